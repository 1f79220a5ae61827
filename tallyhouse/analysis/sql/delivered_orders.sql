SELECT *, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS days,
       coalesce(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, false) AS is_late
FROM lead_orders
WHERE order_delivered_customer_date >= order_purchase_timestamp
  AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
