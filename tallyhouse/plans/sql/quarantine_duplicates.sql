SELECT table_name AS source_table, record_identifier, 'UNIQ-' || table_name AS rule_id,
       row_number() OVER copies AS copy_no,
       row_json = first_value(row_json) OVER copies AS is_exact_copy,
       row_json AS original_values_or_context
FROM staging_rows
WINDOW copies AS (PARTITION BY table_name, key_texts ORDER BY texts)
QUALIFY copy_no > 1
