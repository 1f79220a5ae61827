SELECT * FROM raw_customers c
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c) = 1
