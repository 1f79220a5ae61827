-- What the estimated active customers are measured against.
WITH activity AS (
    SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS active_in
    FROM raw_customers JOIN typed_orders USING (customer_id)
    WHERE person IS NOT NULL AND active_in IS NOT NULL
)
SELECT order_month,
       count(DISTINCT person) FILTER (active_in = order_month) AS active_customers,
       count(DISTINCT person) FILTER (date_diff('month', active_in, order_month) < 12) AS trailing_12_customers,
       count(DISTINCT person) AS cumulative_customers
FROM (SELECT DISTINCT active_in AS order_month FROM activity) JOIN activity ON active_in <= order_month
GROUP BY order_month
