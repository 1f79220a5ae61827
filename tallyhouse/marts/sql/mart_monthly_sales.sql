SELECT date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS order_month,
       count(DISTINCT order_id) AS total_orders,
       sum(price_sum) AS gmv, sum(freight_sum) AS total_freight,
       sum(price_sum + freight_sum) AS merchandise_plus_freight,
       CASE WHEN total_orders > 0 THEN gmv::DOUBLE / total_orders END AS aov
FROM typed_orders LEFT JOIN item_sums USING (order_id)
GROUP BY order_month
