SELECT order_id, order_status, is_deleted, update_id AS last_update_id,
       min(exported_at) OVER (PARTITION BY order_id) AS first_exported_at, exported_at AS last_exported_at,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS update_count
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
