WITH filled AS (
    SELECT table_name, column_name, count(text) AS n FROM staging_cells GROUP BY ALL
), spellings AS (
    SELECT table_name, column_name, text, count(*) AS n
    FROM staging_cells
    WHERE text IS NOT NULL
      AND CASE kind WHEN 'int' THEN as_int IS NULL WHEN 'number' THEN as_number IS NULL
           WHEN 'time' THEN as_time IS NULL END
    GROUP BY ALL
), unreadable AS (
    SELECT table_name, column_name, sum(n)::BIGINT AS n, first(text ORDER BY n DESC, text) AS commonest
    FROM spellings GROUP BY ALL
)
SELECT table_name, column_name, kind AS expected_type,
       coalesce(f.n, 0) AS filled_values, coalesce(u.n, 0) AS unreadable_values, commonest AS commonest_unreadable,
       CASE WHEN u.n > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM staging_columns
LEFT JOIN filled f USING (table_name, column_name)
LEFT JOIN unreadable u USING (table_name, column_name)
WHERE kind <> 'text'
