-- Every payment row with typed values; "raw" is the row as text.
SELECT order_id, payment_type,
       CASE WHEN regexp_full_match(COLUMNS('sequential|installments'), ' *-?\d{1,9} *')
            THEN COLUMNS('sequential|installments')::INTEGER END,
       CASE WHEN regexp_full_match(payment_value, ' *-?\d{1,12}(\.\d+)? *')
            THEN payment_value::DECIMAL(18, 2) END AS payment_value,
       p AS raw
FROM raw_order_payments p
