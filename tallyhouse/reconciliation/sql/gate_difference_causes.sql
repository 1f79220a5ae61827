WITH order_rows AS (
    SELECT order_id, count(*) AS copies, count(DISTINCT [date_trunc('month', order_purchase_timestamp)]) AS months
    FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id
), product_rows AS (
    SELECT product_id, count(*) AS copies FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
), sold AS (
    SELECT *, 1 AS item FROM clean_order_items
), causes(check_name, cause, id_count, item_rows, difference) AS (
    SELECT 'Category GMV', 'repeated_product', count(DISTINCT product_id), count(item), sum(price * (copies - 1))
    FROM product_rows LEFT JOIN sold USING (product_id) WHERE copies > 1
    UNION ALL
    SELECT 'Monthly GMV', 'repeated_order', count(DISTINCT order_id), count(item), sum(price * (copies - 1))
    FROM order_rows LEFT JOIN sold USING (order_id) WHERE copies > 1
    UNION ALL
    SELECT 'Monthly GMV', 'unknown_order', count(DISTINCT order_id), count(*), -sum(price)
    FROM sold ANTI JOIN order_rows USING (order_id) WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'Monthly GMV', 'no_order_id', 0, count(*), -sum(price) FROM sold WHERE order_id IS NULL
    UNION ALL
    SELECT 'Monthly Orders', 'order_in_several_months', count(DISTINCT order_id), count(item),
           (SELECT sum(months - 1)::BIGINT FROM order_rows)
    FROM order_rows LEFT JOIN sold USING (order_id) WHERE months > 1
)
SELECT * REPLACE (coalesce(difference, 0)::DECIMAL(38, 2) AS difference) FROM causes
