SELECT metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM mart_order_kpis) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
