-- Every item row once, with the lead rows of its order, customer and product.
SELECT i.*, order_purchase_timestamp, date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       customer_unique_id, customer_state,
       product_category_name, coalesce(product_category_name, 'Unknown') AS product_category
FROM clean_order_items i
LEFT JOIN lead_orders USING (order_id)
LEFT JOIN lead_customers USING (customer_id)
LEFT JOIN lead_products USING (product_id)
