-- What the estimated delivery quantiles are measured against.
SELECT customer_state, list(days ORDER BY days) AS days
FROM delivered_orders LEFT JOIN lead_customers USING (customer_id)
GROUP BY customer_state
