WITH translations AS (
    SELECT product_category_name, min(product_category_name_english) AS english
    FROM raw_product_category_name_translation GROUP BY ALL
)
SELECT coalesce(english, product_category) AS category, count(*) AS total_items,
       count(*) - count(english) AS untranslated_items,
       sum(price) AS gmv, sum(freight_value) AS total_freight, count(DISTINCT order_id) AS order_count
FROM described_items LEFT JOIN translations USING (product_category_name)
GROUP BY category
