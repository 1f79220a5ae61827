-- Every product row with typed numbers. "raw" is the row as text, and copy_no 1 marks a key's lead row.
SELECT product_id, product_category_name,
       CASE WHEN regexp_full_match(COLUMNS('_(lenght|qty|g|cm)$'), ' *-?\d{1,12}(\.\d+)? *')
            THEN COLUMNS('_(lenght|qty|g|cm)$')::DECIMAL(18, 2) END,
       p AS raw,
       row_number() OVER (PARTITION BY product_id ORDER BY p) AS copy_no
FROM raw_products p
