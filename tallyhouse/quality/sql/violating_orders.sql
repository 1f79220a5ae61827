SELECT 'A' AS violation, * FROM typed_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at > order_delivered_carrier_date
UNION ALL
SELECT 'B', * FROM typed_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date > order_delivered_customer_date
