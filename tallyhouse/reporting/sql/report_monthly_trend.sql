SELECT strftime(m.order_month, '%Y-%m') AS month_label, m.total_orders, m.gmv,
       (SELECT coalesce(sum(gmv), 0) FROM mart_monthly_sales e WHERE e.order_month <= m.order_month) AS cumulative_gmv,
       100 * (m.gmv - last_month.gmv)::DOUBLE / nullif(last_month.gmv, 0) AS mom_growth_pct,
       100 * (m.gmv - last_year.gmv)::DOUBLE / nullif(last_year.gmv, 0) AS yoy_growth_pct
FROM mart_monthly_sales m
LEFT JOIN mart_monthly_sales last_month ON last_month.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN mart_monthly_sales last_year ON last_year.order_month = m.order_month - INTERVAL 12 MONTH
WHERE m.order_month IS NOT NULL
