SELECT coalesce(r.table_name, 'ALL') AS table_name,
       coalesce(r.quality_dimension, 'ALL') AS quality_dimension,
       count(*) AS rule_count,
       count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'WARN') AS warned,
       count(*) FILTER (status = 'FAIL') AS failed,
       sum(failed_records)::BIGINT AS failed_records,
       arg_max(status, list_position(['PASS', 'WARN', 'FAIL'], status)) AS worst_status
FROM quality_validation r
GROUP BY CUBE (r.table_name, r.quality_dimension)
