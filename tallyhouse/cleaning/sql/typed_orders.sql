-- Every order row with typed times. "raw" is the row as text, and copy_no 1 marks a key's lead row.
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'),
                                   ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND NOT starts_with(trim(COLUMNS('_(timestamp|at|date)$')), '0000')
            THEN try_cast(trim(COLUMNS('_(timestamp|at|date)$')) AS TIMESTAMP) END,
       o AS raw,
       row_number() OVER (PARTITION BY order_id ORDER BY o) AS copy_no
FROM raw_orders o
