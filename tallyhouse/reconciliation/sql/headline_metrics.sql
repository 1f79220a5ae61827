SELECT unnest(['Orders', 'Customers', 'Repeat customers', 'GMV', 'Freight', 'Merchandise + Freight', 'Items sold',
               'Average Review Score']) AS metric,
       unnest([total_orders, total_customers, repeat_customers, gmv, total_freight, merchandise_plus_freight,
               total_items, average_review_score])::DOUBLE AS value
FROM mart_order_kpis
UNION ALL
SELECT 'Payment Value', sum(total_payment_value)::DOUBLE FROM mart_payment_analysis
UNION ALL
SELECT unnest(['Timestamp anomalies', 'Missing product categories', 'Invalid payment records',
               'Invalid product records', 'Total invalid records']),
       unnest([orders_with_timestamp_anomalies, products_with_missing_category, invalid_payment_records,
               invalid_product_records, total_invalid_records])::DOUBLE
FROM mart_data_quality_summary
