"""KPI marts. Each child table is aggregated per order before any join to avoid double counting."""
