WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS payment_value FROM clean_order_payments GROUP BY ALL
), reviewed AS (
    SELECT order_id, count(*) AS reviews, avg(review_score) AS average_review_score
    FROM clean_order_reviews GROUP BY ALL
)
SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp,
       coalesce(items, 0) AS item_count, price_sum AS gmv, freight_sum AS total_freight,
       coalesce(payments, 0) AS payment_count, payment_value,
       coalesce(reviews, 0) AS review_count, average_review_score
FROM lead_orders
LEFT JOIN lead_customers USING (customer_id)
LEFT JOIN item_sums USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id)
