-- Every staging value as text, and as each type that it can be read as.
SELECT row_id, table_name, column_name, kind, text,
       CASE WHEN regexp_full_match(text, ' *-?\d{1,9} *') THEN text::INTEGER END AS as_int,
       CASE WHEN regexp_full_match(text, ' *-?\d{1,12}(\.\d+)? *') THEN text::DECIMAL(18, 2) END AS as_number,
       CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND NOT starts_with(trim(text), '0000')
            THEN try_cast(trim(text) AS TIMESTAMP) END AS as_time
FROM (SELECT row_id, table_name, unnest(names) AS column_name, unnest(texts) AS text FROM staging_rows)
JOIN staging_columns USING (table_name, column_name)
