WITH dated AS (
    SELECT *, min(date_trunc('month', order_purchase_timestamp)::DATE)
              OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_facts
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_purchase_timestamp::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       count(*) AS order_count, sum(gmv) AS gmv
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
