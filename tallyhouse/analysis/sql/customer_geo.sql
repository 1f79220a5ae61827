SELECT upper(trim(c.customer_state, ' ')) AS customer_state, lower(trim(c.customer_city, ' ')) AS customer_city,
       count(DISTINCT customer_unique_id) AS customer_count, count(*) AS order_count, sum(price_sum) AS gmv
FROM lead_orders JOIN lead_customers c USING (customer_id) LEFT JOIN item_sums USING (order_id)
GROUP BY 1, 2
