WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS amount FROM clean_order_payments GROUP BY ALL
)
SELECT order_id, coalesce(price_sum, 0) + coalesce(freight_sum, 0) AS items_total, coalesce(amount, 0) AS payment_total,
       payment_total - items_total AS difference,
       CASE WHEN items IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid' WHEN difference < -0.01 THEN 'underpaid' ELSE 'matched' END AS status
FROM item_sums FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
