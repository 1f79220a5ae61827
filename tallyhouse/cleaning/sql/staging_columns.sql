-- The 47 staging columns, and what their text stands for.
WITH described AS (
    SELECT 'customers' AS table_name, column_name FROM (DESCRIBE FROM raw_customers)
    UNION ALL SELECT 'orders', column_name FROM (DESCRIBE FROM raw_orders)
    UNION ALL SELECT 'order_items', column_name FROM (DESCRIBE FROM raw_order_items)
    UNION ALL SELECT 'order_payments', column_name FROM (DESCRIBE FROM raw_order_payments)
    UNION ALL SELECT 'order_reviews', column_name FROM (DESCRIBE FROM raw_order_reviews)
    UNION ALL SELECT 'products', column_name FROM (DESCRIBE FROM raw_products)
    UNION ALL SELECT 'sellers', column_name FROM (DESCRIBE FROM raw_sellers)
    UNION ALL SELECT 'product_category_name_translation', column_name
              FROM (DESCRIBE FROM raw_product_category_name_translation)
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('order_item_id', 'payment_sequential', 'payment_installments', 'review_score')
            THEN 'int'
            WHEN regexp_matches(column_name, '(^price|_value|_lenght|_qty|_g|_cm)$') THEN 'number'
            WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'time'
            ELSE 'text' END AS kind
FROM described
