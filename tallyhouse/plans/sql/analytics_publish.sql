WITH checks(check_name, base_value, mart_value) AS (
    SELECT 'GMV', sum(price), (SELECT gmv FROM mart_order_kpis) FROM clean_order_items
    UNION ALL SELECT 'Freight', sum(freight_value), (SELECT total_freight FROM mart_order_kpis) FROM clean_order_items
    UNION ALL SELECT 'Orders', count(DISTINCT order_id), (SELECT total_orders FROM mart_order_kpis) FROM raw_orders
    UNION ALL SELECT 'Customers', count(DISTINCT customer_unique_id), (SELECT total_customers FROM mart_order_kpis)
              FROM raw_customers
    UNION ALL SELECT 'Payments', sum(payment_value), (SELECT sum(total_payment_value) FROM mart_payment_analysis)
              FROM clean_order_payments
    UNION ALL SELECT 'Cat GMV', sum(price), (SELECT sum(gmv) FROM mart_category_sales) FROM clean_order_items
    UNION ALL SELECT 'Month GMV', sum(price), (SELECT sum(gmv) FROM mart_monthly_sales) FROM clean_order_items
    UNION ALL SELECT 'Mth Orders', count(DISTINCT order_id), (SELECT sum(total_orders)::BIGINT FROM mart_monthly_sales)
              FROM raw_orders
)
SELECT *, base_value IS NOT DISTINCT FROM mart_value AS is_match FROM checks
