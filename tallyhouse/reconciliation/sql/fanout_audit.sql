-- Carries out the flat join that the job only calculates.
WITH flat AS (
    SELECT order_id, count(*) AS joined_rows, sum(price) AS joined_price, sum(payment_value) AS joined_paid
    FROM raw_orders JOIN clean_order_items USING (order_id) JOIN typed_payments USING (order_id)
    GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS amount FROM typed_payments GROUP BY ALL
)
SELECT items > 1 AS many_items, payments > 1 AS many_payments,
       count(*) AS order_count, sum(joined_rows)::BIGINT AS flat_rows,
       coalesce(sum(price_sum), 0) AS true_gmv, coalesce(sum(joined_price), 0) AS flat_gmv,
       coalesce(sum(amount), 0) AS true_payment_value, coalesce(sum(joined_paid), 0) AS flat_payment_value
FROM flat JOIN item_sums USING (order_id) JOIN paid USING (order_id)
GROUP BY 1, 2
