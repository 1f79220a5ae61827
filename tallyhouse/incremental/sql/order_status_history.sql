WITH versions AS (
    SELECT order_id, NULL::TIMESTAMP AS exported_at, false AS is_deleted, order_status FROM lead_orders
    UNION ALL
    SELECT order_id, exported_at, is_deleted, order_status FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, exported_at ORDER BY update_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER timeline AS place, lead(exported_at) OVER timeline AS replaced_at,
           row_number() OVER timeline
               - row_number() OVER (PARTITION BY order_id, is_deleted, order_status
                                    ORDER BY exported_at NULLS FIRST) AS island
    FROM versions
    WINDOW timeline AS (PARTITION BY order_id ORDER BY exported_at NULLS FIRST)
)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY min(place)))::INTEGER AS period_no, order_status,
       first(exported_at ORDER BY place) AS valid_from, last(replaced_at ORDER BY place) AS valid_to,
       valid_to IS NULL AS is_current
FROM islands
WHERE NOT is_deleted
GROUP BY order_id, order_status, island
