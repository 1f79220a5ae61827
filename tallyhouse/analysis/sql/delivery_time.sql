SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month, count(*) AS delivered_orders,
       avg(days) AS average_days, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       count(*) FILTER (is_late) AS late_orders
FROM delivered_orders
GROUP BY order_month
