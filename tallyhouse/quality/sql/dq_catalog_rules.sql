WITH named AS (
    SELECT rule_id, table_name, unnest(column_names) AS column_name, generate_subscripts(column_names, 1) AS place
    FROM quality_rules
), sound AS (
    SELECT * FROM quality_rules r
    WHERE rule_id NOT IN (SELECT rule_id FROM named ANTI JOIN staging_columns USING (table_name, column_name))
      AND CASE WHEN quality_dimension IN ('COMPLETENESS', 'VALIDITY') THEN len(column_names) = 1
               WHEN quality_dimension = 'UNIQUENESS' THEN len(column_names) >= 1
               WHEN quality_dimension = 'CONSISTENCY' THEN len(column_names) = 2
               WHEN quality_dimension = 'REFERENTIAL' THEN len(column_names) = 1 AND EXISTS (
                   FROM staging_columns c WHERE c.table_name = r.parent_table AND c.column_name = r.parent_column) END
), tested AS (
    SELECT rule_id, list(text ORDER BY place) AS texts, list(as_time ORDER BY place) AS times, max(as_number) AS number
    FROM named JOIN staging_cells USING (table_name, column_name)
    GROUP BY rule_id, row_id
), failures AS (
    SELECT rule_id FROM sound JOIN tested USING (rule_id)
    WHERE CASE quality_dimension
               WHEN 'COMPLETENESS' THEN texts[1] IS NULL
               WHEN 'CONSISTENCY' THEN times[1] > times[2]
               WHEN 'VALIDITY' THEN (number < min_value AND NOT isnan(min_value)) OR number > max_value END
    UNION ALL
    SELECT rule_id FROM sound JOIN tested USING (rule_id)
    WHERE quality_dimension = 'UNIQUENESS'
    GROUP BY rule_id, texts HAVING count(*) > 1
    UNION ALL
    SELECT rule_id FROM sound JOIN tested USING (rule_id)
    ANTI JOIN staging_cells p ON p.table_name = parent_table AND p.column_name = parent_column AND p.text = texts[1]
    WHERE quality_dimension = 'REFERENTIAL'
), counted AS (
    SELECT rule_id,
           (SELECT count(*) FROM tested t
            WHERE t.rule_id = s.rule_id AND (quality_dimension <> 'VALIDITY' OR texts[1] IS NOT NULL)) AS total_records,
           (SELECT count(*) FROM failures f WHERE f.rule_id = s.rule_id) AS failed_records
    FROM sound s
)
SELECT rule_id, total_records, failed_records,
       CASE WHEN failed_records IS NULL THEN 'ERROR' WHEN failed_records = 0 THEN 'PASS'
            WHEN severity = 'HIGH' THEN 'FAIL' ELSE 'WARN' END AS status
FROM quality_rules LEFT JOIN counted USING (rule_id)
