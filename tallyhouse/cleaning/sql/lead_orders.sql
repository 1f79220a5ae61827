SELECT * FROM typed_orders WHERE copy_no = 1 AND order_id IS NOT NULL
