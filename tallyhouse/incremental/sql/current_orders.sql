WITH timed(order_id, customer_id, order_status, purchase, approval, carrier, delivery, estimate, update_id) AS (
    SELECT order_id, customer_id, order_status,
           CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'),
                                       ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                     AND NOT starts_with(trim(COLUMNS('_(timestamp|at|date)$')), '0000')
                THEN try_cast(trim(COLUMNS('_(timestamp|at|date)$')) AS TIMESTAMP) END,
           update_id
    FROM updated_export
)
SELECT order_id, customer_id, order_status, purchase AS order_purchase_timestamp,
       if(approval < purchase, NULL, approval) AS order_approved_at,
       if(carrier < approval, NULL, carrier) AS order_delivered_carrier_date,
       if(delivery < carrier, NULL, delivery) AS order_delivered_customer_date,
       estimate AS order_estimated_delivery_date,
       coalesce(approval < purchase OR carrier < approval OR delivery < carrier, false) AS has_timestamp_anomaly,
       update_id AS last_update_id
FROM timed
