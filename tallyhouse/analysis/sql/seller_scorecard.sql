WITH sales AS (
    SELECT seller_id, count(*) AS total_items, count(DISTINCT order_id) AS order_count, sum(price) AS gmv,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date
                            AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)) AS late_items
    FROM clean_order_items LEFT JOIN lead_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
), ratings AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS average_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM raw_order_items) JOIN clean_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT sales.*, coalesce(reviews, 0) AS review_count, average_review_score
FROM sales LEFT JOIN ratings USING (seller_id)
