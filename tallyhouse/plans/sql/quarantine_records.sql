SELECT 'products' AS source_table, product_id AS record_identifier,
       if(product_weight_g <= 0, 'DOM-products-weight', 'COMP-products-dims') AS rule_id,
       'Physical Dimensions Validation' AS rule_name,
       if(product_weight_g <= 0, 'Weight must be > 0', 'Missing all physical dimensions') AS failure_reason,
       to_json(raw)::VARCHAR AS original_values_or_context
FROM typed_products
WHERE product_weight_g <= 0 OR product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NULL
UNION ALL
SELECT 'order_payments', raw.order_id || '-' || raw.payment_sequential,
       'DOM-order_payments-installments', 'Installments > 0', 'Installments is < 1', to_json(raw)::VARCHAR
FROM typed_payments
WHERE payment_installments < 1
