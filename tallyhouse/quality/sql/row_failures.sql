-- One row per staging row and built-in rule that it breaks, uniqueness aside.
WITH full_timelines AS (
    SELECT row_id, column_name, as_time
    FROM staging_cells
    WHERE table_name = 'orders' AND kind = 'time' AND column_name NOT LIKE '%estimated%'
    QUALIFY count(as_time) OVER (PARTITION BY row_id) = 4
), suspects AS (
    SELECT row_id, 'COMP-' || table_name || '-' || column_name AS rule_id FROM staging_cells WHERE text IS NULL
    UNION ALL
    SELECT row_id, 'DOM-' || table_name || '-' || column_name
    FROM staging_cells
    WHERE CASE WHEN column_name = 'review_score' THEN as_int NOT BETWEEN 1 AND 5
               WHEN kind = 'int' THEN as_int < 1
               WHEN table_name = 'products' THEN as_number <= 0
               ELSE as_number < 0 END
    UNION ALL
    SELECT c.row_id, k.rule_id
    FROM staging_cells c
    JOIN foreign_keys k ON k.child = c.table_name AND k.column_name = c.column_name
    ANTI JOIN staging_cells p ON p.table_name = k.parent AND p.column_name = c.column_name AND p.text = c.text
    UNION ALL
    SELECT row_id, 'DATE-' || a.column_name || ' <= ' || b.column_name
    FROM full_timelines a JOIN full_timelines b USING (row_id)
    WHERE a.as_time > b.as_time
)
SELECT row_id, r.* FROM suspects JOIN builtin_rules r USING (rule_id)
