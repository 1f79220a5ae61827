SELECT violation,
       (row_number() OVER (PARTITION BY violation
                           ORDER BY order_id, order_status, order_purchase_timestamp, order_approved_at,
                                    order_delivered_carrier_date,
                                    order_delivered_customer_date))::INTEGER AS example_no,
       order_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date
FROM violating_orders
QUALIFY example_no <= 3
