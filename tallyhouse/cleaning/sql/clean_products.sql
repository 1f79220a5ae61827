SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
       CASE WHEN product_weight_g > 0 THEN COLUMNS('_(g|cm)$') END
FROM typed_products
