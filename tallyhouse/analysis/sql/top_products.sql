SELECT product_category,
       (row_number() OVER (PARTITION BY product_category
                           ORDER BY count(*) DESC, sum(price) DESC NULLS LAST, product_id))::INTEGER AS row_no,
       product_id, count(*) AS units_sold, sum(price) AS gmv, sum(price)::DOUBLE / count(price) AS average_price
FROM described_items
WHERE product_id IS NOT NULL
GROUP BY product_category, product_id
QUALIFY row_no <= 10
