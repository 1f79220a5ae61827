-- What the estimated column profile is measured against.
SELECT table_name, column_name,
       count(row_id) AS row_count,
       count(row_id) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
       min(length(text))::INTEGER AS min_length,
       max(length(text))::INTEGER AS max_length,
       count(DISTINCT text) AS distinct_values
FROM staging_columns LEFT JOIN staging_cells USING (table_name, column_name)
GROUP BY table_name, column_name
