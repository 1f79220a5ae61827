WITH parts(status, order_id, cost, paid) AS (
    SELECT status, order_id, items_total, payment_total FROM recon_order_payments
    UNION ALL SELECT 'no_order_id', NULL, coalesce(price, 0) + coalesce(freight_value, 0), 0
              FROM clean_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'no_order_id', NULL, 0, payment_value FROM clean_order_payments WHERE order_id IS NULL
)
SELECT coalesce(status, 'total') AS cause, count(DISTINCT order_id) AS order_count,
       coalesce(sum(cost), 0) AS items_total, coalesce(sum(paid), 0) AS payment_total,
       payment_total - items_total AS gap
FROM parts
GROUP BY ROLLUP (status)
