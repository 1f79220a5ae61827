SELECT * FROM typed_products WHERE copy_no = 1 AND product_id IS NOT NULL
