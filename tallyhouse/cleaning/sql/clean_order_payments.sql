SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM typed_payments
WHERE payment_installments >= 1
