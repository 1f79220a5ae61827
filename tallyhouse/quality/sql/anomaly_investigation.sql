WITH affected AS (
    SELECT order_id, list(DISTINCT violation) AS violations
    FROM violating_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT (SELECT count(*) FROM affected WHERE 'A' IN violations) AS orders_a,
       (SELECT count(*) FROM affected WHERE 'B' IN violations) AS orders_b,
       (SELECT count(*) FROM affected WHERE len(violations) = 2) AS orders_both,
       (SELECT count(*) FROM affected) AS orders_affected,
       (SELECT count(DISTINCT order_id) FROM raw_orders ANTI JOIN affected USING (order_id)) AS orders_unaffected,
       (SELECT count(*) FROM affected SEMI JOIN raw_order_items USING (order_id)) AS with_items,
       (SELECT count(DISTINCT order_id) FROM affected JOIN clean_order_items USING (order_id)
        WHERE price > 0) AS with_positive_price,
       (SELECT count(*) FROM affected SEMI JOIN raw_order_payments USING (order_id)) AS with_payments,
       (SELECT count(DISTINCT order_id)
        FROM affected JOIN raw_orders USING (order_id) SEMI JOIN raw_customers USING (customer_id)) AS with_customer,
       count(*) FILTER (has_missing_dims) AS products_missing_dims,
       count(*) FILTER (has_bad_weight) AS products_bad_weight,
       count(*) FILTER (has_missing_dims AND has_bad_weight) AS products_both,
       count(*) AS products_affected
FROM inv_affected_products
