SELECT total_orders, count(*) AS customer_count
FROM mart_customer_analysis
WHERE customer_unique_id IS NOT NULL
GROUP BY total_orders
