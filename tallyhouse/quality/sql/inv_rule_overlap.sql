WITH severe AS (
    SELECT row_id, table_name, rule_id, count(*) OVER (PARTITION BY rule_id) AS rule_rows
    FROM row_failures WHERE severity = 'HIGH'
)
SELECT a.table_name, a.rule_id AS rule_a, b.rule_id AS rule_b, a.rule_rows AS rows_a, b.rule_rows AS rows_b,
       count(*) AS rows_both, a.rule_rows + b.rule_rows - count(*) AS rows_either
FROM severe a JOIN severe b ON a.row_id = b.row_id AND a.rule_id < b.rule_id
GROUP BY 1, 2, 3, 4, 5
