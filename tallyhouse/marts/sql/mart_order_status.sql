SELECT order_status, count(*) AS total_orders, 100 * count(*) / sum(count(*)) OVER () AS percentage_of_orders
FROM raw_orders
GROUP BY order_status
