WITH records AS (
    SELECT row_number() OVER (ORDER BY source_table, original_values_or_context) AS record_no, *
    FROM quarantine_records
), cells AS (
    SELECT record_no, source_table, record_identifier,
           unnest(json_keys(original_values_or_context)) AS column_name,
           unnest(json_extract_string(original_values_or_context, '$.*')) AS original
    FROM records
), winners AS (
    SELECT * FROM record_corrections
    WHERE column_name NOT IN ('product_id', 'order_id', 'payment_sequential')
    QUALIFY row_number() OVER (
        PARTITION BY source_table, record_identifier, column_name ORDER BY correction_id DESC
    ) = 1
), corrected AS (
    SELECT *, if(correction_id IS NULL, original, corrected_value) AS text,
           CASE WHEN regexp_full_match(text, ' *-?\d{1,9} *') THEN text::INTEGER END AS as_int,
           CASE WHEN regexp_full_match(text, ' *-?\d{1,12}(\.\d+)? *') THEN text::DECIMAL(18, 2) END AS as_number
    FROM cells LEFT JOIN winners USING (source_table, record_identifier, column_name)
), judged AS (
    SELECT source_table, record_identifier, count(correction_id) AS corrected_columns,
           json_group_object(column_name, text)::VARCHAR AS current_values,
           max(as_number) FILTER (column_name = 'product_weight_g') AS weight,
           max(as_int) FILTER (column_name = 'payment_installments') AS installments,
           max(as_number) FILTER (column_name = 'payment_value') AS amount,
           installments >= 1 OR weight > 0 AND count(as_number) FILTER (
               column_name IN ('product_length_cm', 'product_height_cm', 'product_width_cm')
           ) = 3 AS passes
    FROM corrected GROUP BY record_no, source_table, record_identifier
)
SELECT source_table, record_identifier, if(passes, 'released', 'held') AS status, corrected_columns,
       if(passes, weight, NULL) AS product_weight_g, if(passes, installments, NULL) AS payment_installments,
       if(passes, amount, NULL) AS payment_value, current_values
FROM judged
