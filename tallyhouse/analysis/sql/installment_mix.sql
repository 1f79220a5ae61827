SELECT payment_type, payment_installments, count(*) AS payment_count, sum(payment_value) AS total_payment_value,
       sum(payment_value)::DOUBLE / count(payment_value) AS average_payment_value,
       count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share_of_type
FROM clean_order_payments
GROUP BY payment_type, payment_installments
