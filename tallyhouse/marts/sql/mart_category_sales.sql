WITH sold AS (
    SELECT ifnull(product_category_name, 'Unknown') AS product_category, order_id, price, freight_value AS freight
    FROM clean_order_items LEFT JOIN raw_products USING (product_id)
)
SELECT product_category, count(*) AS total_items, sum(price) AS gmv, sum(freight) AS total_freight,
       sum(price + freight) AS merchandise_plus_freight, count(DISTINCT order_id) AS order_count
FROM sold
GROUP BY ALL
