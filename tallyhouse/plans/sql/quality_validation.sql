WITH repeated_keys AS (
    SELECT 'UNIQ-' || table_name AS rule_id FROM staging_rows GROUP BY table_name, key_texts HAVING count(*) > 1
), failures AS (
    SELECT rule_id FROM row_failures UNION ALL SELECT rule_id FROM repeated_keys
), counted AS (
    SELECT r.*,
           CASE WHEN quality_dimension = 'VALIDITY'
                THEN (SELECT count(text) FROM staging_cells c
                      WHERE c.table_name = r.table_name AND c.column_name = r.column_name)
                ELSE (SELECT count(*) FROM staging_rows s WHERE s.table_name = r.table_name) END AS total_records,
           (SELECT count(*) FROM failures f WHERE f.rule_id = r.rule_id) AS failed_records
    FROM builtin_rules r
)
SELECT *,
       coalesce(100 * failed_records / nullif(total_records, 0), 0) AS failure_percentage,
       CASE WHEN failed_records = 0 THEN 'PASS' WHEN severity = 'LOW' THEN 'WARN' ELSE 'FAIL' END AS status
FROM counted
