WITH texts(export, table_name, text) AS (
    SELECT 'raw', 'orders', order_purchase_timestamp FROM raw_orders
    UNION ALL SELECT 'raw', 'order_reviews', review_creation_date FROM raw_order_reviews
    UNION ALL SELECT 'later', 'orders', order_purchase_timestamp FROM later_orders
    UNION ALL SELECT 'later', 'order_reviews', review_creation_date FROM later_order_reviews
), daily AS (
    SELECT export, table_name, try_cast(trim(text) AS TIMESTAMP)::DATE AS active_on, count(*) AS n
    FROM texts
    WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
      AND NOT starts_with(trim(text), '0000')
    GROUP BY ALL
), periods AS (
    SELECT export, table_name, min(active_on) AS first_day, max(max(active_on)) OVER (PARTITION BY export) AS last_day
    FROM daily GROUP BY export, table_name
), calendar AS (
    SELECT export, table_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS active_on
    FROM periods
), judged AS (
    SELECT export, table_name, active_on AS calendar_day, coalesce(n, 0) AS row_count,
           list_sort(list(n) OVER around, 'DESC', 'NULLS LAST')[count(*) OVER around // 2 + 1] AS expected_rows
    FROM calendar LEFT JOIN daily USING (export, table_name, active_on)
    WINDOW around AS (
        PARTITION BY export, table_name, dayofweek(active_on) ORDER BY active_on
        ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER around >= 3
)
SELECT *, if(row_count < expected_rows, 'gap', 'surge') AS finding
FROM judged
WHERE abs(sqrt(row_count) - sqrt(expected_rows)) > 2
  AND (row_count >= 1.5 * expected_rows OR expected_rows >= 1.5 * row_count)
