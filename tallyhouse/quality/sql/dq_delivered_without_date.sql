SELECT order_id, customer_id, order_purchase_timestamp,
       CASE WHEN raw.order_delivered_customer_date IS NULL THEN 'missing'
            WHEN order_delivered_customer_date IS NULL THEN 'unreadable'
            ELSE 'before_carrier' END AS reason
FROM typed_orders
WHERE order_status = 'delivered'
  AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date < order_delivered_carrier_date)
