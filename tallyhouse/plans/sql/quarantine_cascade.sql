SELECT table_name, count(fate) AS staging_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows
FROM (SELECT DISTINCT table_name FROM staging_columns) LEFT JOIN cascade_fates USING (table_name)
GROUP BY table_name
