-- Every ordered pair of products that share a basket: the listing that the jobs avoid.
SELECT a.product_id, b.product_id AS neighbour, count(DISTINCT order_id) AS weight
FROM raw_order_items a JOIN raw_order_items b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
