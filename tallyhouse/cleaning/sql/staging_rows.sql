-- Every row of the eight tables in one shape. A table's key is always its leading columns.
WITH documents AS (
    SELECT 'customers' AS table_name, 1 AS key_width, to_json(t) AS document FROM raw_customers t
    UNION ALL SELECT 'orders', 1, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'order_items', 2, to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'order_payments', 2, to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'order_reviews', 2, to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'products', 1, to_json(t) FROM raw_products t
    UNION ALL SELECT 'sellers', 1, to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'product_category_name_translation', 1, to_json(t) FROM raw_product_category_name_translation t
)
SELECT row_number() OVER (ORDER BY table_name, document::VARCHAR) AS row_id,
       table_name,
       document::VARCHAR AS row_json,
       json_keys(document) AS names,
       json_extract_string(document, '$.*') AS texts,
       texts[1:key_width] AS key_texts,
       CASE WHEN key_width = 1 THEN texts[1] ELSE texts[1] || '-' || texts[2] END AS record_identifier
FROM documents
