WITH per_order AS (
    SELECT payment_type, order_id, count(*) AS payments, count(payment_value) AS amounts, sum(payment_value) AS paid
    FROM clean_order_payments GROUP BY ALL
)
SELECT payment_type, count(order_id) AS total_orders, sum(payments)::BIGINT AS payment_transaction_count,
       sum(paid) AS total_payment_value, sum(paid)::DOUBLE / sum(amounts) AS average_payment_value
FROM per_order
GROUP BY ALL
