SELECT order_id, 'no_order' AS problem, count(*) AS row_count, sum(payment_value) AS payment_value
FROM typed_payments ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
UNION ALL
SELECT order_id, 'no_payment', count(*), NULL
FROM raw_orders ANTI JOIN raw_order_payments USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
