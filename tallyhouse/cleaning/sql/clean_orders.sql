SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       CASE WHEN o.order_approved_at < o.order_purchase_timestamp THEN false
            WHEN o.order_approved_at IS NOT NULL THEN true END AS is_order_approved_at_valid,
       CASE WHEN is_order_approved_at_valid THEN o.order_approved_at END AS order_approved_at,
       CASE WHEN o.order_delivered_carrier_date < o.order_approved_at THEN false
            WHEN o.order_delivered_carrier_date IS NOT NULL THEN true END AS is_order_delivered_carrier_date_valid,
       CASE WHEN is_order_delivered_carrier_date_valid
            THEN o.order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN o.order_delivered_customer_date < o.order_delivered_carrier_date THEN false
            WHEN o.order_delivered_customer_date IS NOT NULL THEN true END AS is_order_delivered_customer_date_valid,
       CASE WHEN is_order_delivered_customer_date_valid
            THEN o.order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM typed_orders o
