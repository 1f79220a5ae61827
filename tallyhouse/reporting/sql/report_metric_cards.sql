SELECT 'Executive Summary' AS section,
       unnest(['Total Orders', 'Customers', 'GMV', 'AOV', 'Repeat Customers', 'Items Sold', 'Freight',
               'Avg Review']) AS metric,
       unnest([total_orders, total_customers, gmv, aov, repeat_customers, total_items, total_freight,
               average_review_score])::DOUBLE AS value
FROM mart_order_kpis
UNION ALL
SELECT 'Data Quality', metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM mart_data_quality_summary) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
