-- The raw orders after all updates.
WITH versions AS (
    SELECT update_id, exported_at, is_deleted, order_id, customer_id, order_status,
           COLUMNS('^order_.*_(timestamp|at|date)$')
    FROM order_updates
    UNION ALL BY NAME
    SELECT false AS is_deleted, o.* FROM raw_orders o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY o) = 1
)
SELECT * EXCLUDE (exported_at, is_deleted)
FROM versions
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
     AND NOT is_deleted
