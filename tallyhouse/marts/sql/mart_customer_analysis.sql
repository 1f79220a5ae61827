WITH pairs AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp AS purchased, price_sum
    FROM raw_customers JOIN typed_orders USING (customer_id) LEFT JOIN item_sums USING (order_id)
)
SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders, sum(price_sum) AS total_gmv,
       min(purchased) AS first_order_date, max(purchased) AS last_order_date,
       if(total_orders > 1, 'Repeat', 'One-Time') AS customer_type
FROM pairs
GROUP BY customer_unique_id
