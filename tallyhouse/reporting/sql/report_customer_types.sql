SELECT customer_type, count(customer_unique_id) AS total_customers, coalesce(sum(total_gmv), 0) AS total_gmv
FROM mart_customer_analysis
GROUP BY customer_type
