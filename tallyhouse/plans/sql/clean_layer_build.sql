WITH dropped AS (
    SELECT row_id, as_int IS NULL AS is_unaccounted
    FROM staging_cells WHERE column_name = 'payment_installments' AND coalesce(as_int, 0) < 1
), blanked AS (
    SELECT c.row_id, c.column_name
    FROM staging_cells c JOIN staging_cells other USING (row_id)
    WHERE (other.column_name = 'product_weight_g' AND coalesce(other.as_number, 0) <= 0
           AND regexp_matches(c.column_name, '_(g|cm)$'))
       OR (c.as_time < other.as_time
           AND other.column_name || ' <= ' || c.column_name IN (SELECT column_name FROM builtin_rules))
), events AS (
    SELECT table_name,
           CASE is_unaccounted WHEN true THEN 'unaccounted' WHEN false THEN 'left out' ELSE 'clean' END AS event
    FROM staging_rows LEFT JOIN dropped USING (row_id)
    UNION ALL
    SELECT source_table, 'quarantined' FROM quarantine_records
    UNION ALL
    SELECT table_name, 'nulled'
    FROM staging_cells ANTI JOIN dropped USING (row_id)
    WHERE text IS NOT NULL AND (
        CASE kind WHEN 'int' THEN as_int IS NULL WHEN 'number' THEN as_number IS NULL
             WHEN 'time' THEN as_time IS NULL END
        OR (row_id, column_name) IN (SELECT (row_id, column_name) FROM blanked))
)
SELECT table_name,
       count(*) FILTER (event IN ('clean', 'left out', 'unaccounted')) AS staging_rows,
       count(*) FILTER (event = 'clean') AS clean_rows,
       count(*) FILTER (event = 'quarantined') AS quarantined_rows,
       count(*) FILTER (event = 'unaccounted') AS unaccounted_rows,
       count(*) FILTER (event = 'nulled') AS nulled_values
FROM (SELECT DISTINCT table_name FROM staging_columns) LEFT JOIN events USING (table_name)
GROUP BY table_name
