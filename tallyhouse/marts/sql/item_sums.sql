SELECT order_id, count(*) AS items, sum(price) AS price_sum, sum(freight_value) AS freight_sum
FROM clean_order_items
GROUP BY order_id
