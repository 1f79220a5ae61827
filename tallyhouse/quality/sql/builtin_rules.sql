SELECT 'COMP-' || table_name || '-' || column_name AS rule_id, table_name, column_name,
       'COMPLETENESS' AS quality_dimension,
       CASE WHEN column_name IN ('order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
                                 'review_comment_title', 'review_comment_message', 'product_category_name')
            THEN 'LOW' ELSE 'HIGH' END AS severity
FROM staging_columns
WHERE table_name <> 'product_category_name_translation'
  AND column_name NOT IN ('product_name_lenght', 'product_description_lenght', 'product_photos_qty')
UNION ALL
SELECT 'UNIQ-' || table_name, table_name, key_columns, 'UNIQUENESS', 'HIGH'
FROM (VALUES ('customers', 'customer_id'),
             ('orders', 'order_id'),
             ('order_items', 'order_id, order_item_id'),
             ('order_payments', 'order_id, payment_sequential'),
             ('order_reviews', 'review_id, order_id'),
             ('products', 'product_id'),
             ('sellers', 'seller_id'),
             ('product_category_name_translation', 'product_category_name')) AS keyed(table_name, key_columns)
UNION ALL
SELECT rule_id, child, column_name, 'REFERENTIAL', 'HIGH' FROM foreign_keys
UNION ALL
SELECT 'DOM-' || table_name || '-' || column_name, table_name, column_name, 'VALIDITY', 'HIGH'
FROM staging_columns
WHERE column_name IN ('price', 'freight_value', 'payment_sequential', 'payment_installments', 'payment_value',
                      'review_score', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm')
UNION ALL
SELECT 'DATE-' || relation, 'orders', relation, 'CONSISTENCY', 'HIGH'
FROM (VALUES ('order_purchase_timestamp <= order_approved_at'),
             ('order_approved_at <= order_delivered_carrier_date'),
             ('order_delivered_carrier_date <= order_delivered_customer_date')) AS ordered(relation)
