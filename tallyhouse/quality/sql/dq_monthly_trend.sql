WITH reversals AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           order_approved_at < order_purchase_timestamp AS approval,
           order_delivered_carrier_date < order_approved_at AS carrier,
           order_delivered_customer_date < order_delivered_carrier_date AS delivery
    FROM typed_orders
)
SELECT order_month, count(*) AS order_rows,
       count(*) FILTER (approval) AS approval_blanked,
       count(*) FILTER (carrier) AS carrier_blanked,
       count(*) FILTER (delivery) AS delivery_blanked,
       count(*) FILTER (approval OR carrier OR delivery) AS anomalous_rows,
       100 * anomalous_rows / order_rows AS anomaly_percentage
FROM reversals
GROUP BY order_month
