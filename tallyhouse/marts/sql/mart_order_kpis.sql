WITH figures AS (
    SELECT (SELECT count(DISTINCT order_id) FROM raw_orders) AS total_orders,
           (SELECT count(customer_unique_id) FROM mart_customer_analysis) AS total_customers,
           (SELECT count(customer_unique_id)
            FROM mart_customer_analysis m WHERE m.total_orders > 1) AS repeat_customers,
           (SELECT avg(review_score) FROM clean_order_reviews) AS average_review_score,
           sum(price) AS gmv, sum(freight_value) AS total_freight, count(*) AS total_items
    FROM clean_order_items
)
SELECT total_orders, total_customers, gmv, total_freight, gmv + total_freight AS merchandise_plus_freight,
       CASE WHEN total_orders > 0 THEN gmv::DOUBLE / total_orders END AS aov,
       total_items, repeat_customers, average_review_score
FROM figures
