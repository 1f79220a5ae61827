SELECT (row_number() OVER (ORDER BY gmv DESC NULLS FIRST, product_category))::INTEGER AS row_no, product_category, gmv
FROM mart_category_sales
QUALIFY row_no <= 10
