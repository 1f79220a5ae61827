SELECT 'order_approved_at' AS milestone, count(*) AS blanked_times
FROM typed_orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT 'order_delivered_carrier_date', count(*)
FROM typed_orders WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT 'order_delivered_customer_date', count(*)
FROM typed_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
