SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, count(*) AS total_orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       sum(price_sum) AS gmv, sum(freight_sum) AS total_freight
FROM current_orders LEFT JOIN item_sums USING (order_id)
GROUP BY order_month
