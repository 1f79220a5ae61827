WITH statuses AS (
    SELECT order_status FROM violating_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY violation, order_status NULLS LAST) = 1
)
SELECT order_status, count(*) AS order_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM statuses
WHERE order_status IS NOT NULL
GROUP BY order_status
