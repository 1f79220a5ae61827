SELECT count(*) AS total_invalid_records,
       count(*) FILTER (source_table = 'products') AS invalid_product_records,
       count(*) FILTER (source_table = 'order_payments') AS invalid_payment_records,
       (SELECT coalesce(sum(anomalous_rows), 0)::BIGINT FROM dq_monthly_trend) AS orders_with_timestamp_anomalies,
       (SELECT count(*) - count(product_category_name) FROM raw_products) AS products_with_missing_category,
       (SELECT 100 * avg(is_order_approved_at_valid::INTEGER) FROM clean_orders) AS valid_order_timestamp_percentage
FROM quarantine_records
