-- What the estimated hot keys are measured against.
SELECT column_name, text AS key_value, count(*) AS key_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS table_rows
FROM staging_cells
WHERE column_name = 'customer_unique_id'
   OR (table_name = 'order_items' AND column_name IN ('seller_id', 'product_id', 'order_id'))
GROUP BY column_name, text
