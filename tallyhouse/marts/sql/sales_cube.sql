SELECT grouping(order_month, product_category, customer_state)::INTEGER AS grouping_level,
       order_month, product_category, customer_state,
       count(*) AS total_items, sum(price) AS gmv,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS customer_count
FROM described_items
GROUP BY CUBE (order_month, product_category, customer_state)
HAVING count(*) > 0
