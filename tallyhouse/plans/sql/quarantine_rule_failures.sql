SELECT s.table_name AS source_table, record_identifier, rule_id, row_json AS original_values_or_context
FROM row_failures JOIN staging_rows s USING (row_id)
WHERE severity = 'HIGH'
