WITH popularity AS (SELECT product_id, count(DISTINCT order_id) AS baskets FROM raw_order_items GROUP BY ALL)
SELECT l.product_id AS product_a, neighbour AS product_b, weight AS orders_together,
       a.baskets AS orders_a, b.baskets AS orders_b,
       weight * (SELECT count(DISTINCT order_id) FROM raw_order_items WHERE product_id IS NOT NULL)
           / (a.baskets * b.baskets) AS lift
FROM product_links l
JOIN popularity a ON a.product_id = l.product_id
JOIN popularity b ON b.product_id = neighbour
WHERE l.product_id < neighbour AND weight >= 2
