SELECT (row_number() OVER (ORDER BY total_gmv DESC, customer_unique_id))::INTEGER AS row_no,
       customer_unique_id, total_orders, total_gmv, customer_type,
       total_gmv::DOUBLE / nullif(sum(total_gmv) OVER (), 0) AS gmv_share
FROM mart_customer_analysis
WHERE customer_unique_id IS NOT NULL AND total_gmv IS NOT NULL
QUALIFY row_no <= 100
