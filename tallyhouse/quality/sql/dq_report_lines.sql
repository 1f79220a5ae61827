-- Percentages are rounded half to even in whole numbers, so that no floating point is involved.
WITH rounded AS (
    SELECT *,
           (10000 * failed_records) // greatest(total_records, 1) AS floored,
           2 * ((10000 * failed_records) % greatest(total_records, 1)) - greatest(total_records, 1) AS past_half,
           floored + (past_half > 0 OR (past_half = 0 AND floored % 2 = 1))::INTEGER AS hundredths
    FROM quality_validation
)
SELECT rule_id AS item,
       printf('| %s | %s | %s | %s | %d | %d | %d.%02d%% | %s |', rule_id, table_name, column_name, quality_dimension,
              total_records, failed_records, hundredths // 100, hundredths % 100, status) AS line
FROM rounded
UNION ALL
SELECT item, printf('- %s: %d', item, (SELECT count(*) FROM rounded WHERE item IN (status, 'Total Validation Rules')))
FROM (VALUES ('Total Validation Rules'), ('PASS'), ('WARN'), ('FAIL')) AS summary(item)
