SELECT (floor(total_gmv * 0.01) * 100)::DECIMAL(38, 2) AS bucket_start, bucket_start + 100 AS bucket_end,
       count(*) AS customer_count, sum(total_gmv) AS total_gmv
FROM mart_customer_analysis
WHERE customer_unique_id IS NOT NULL
GROUP BY 1
