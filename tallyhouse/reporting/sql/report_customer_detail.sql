SELECT (row_number() OVER (ORDER BY total_gmv DESC NULLS FIRST, customer_unique_id NULLS LAST))::INTEGER AS row_no, *
FROM mart_customer_analysis
QUALIFY row_no <= 500
