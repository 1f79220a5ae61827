SELECT table_name, column_name, text AS spelling, count(*) AS row_count,
       first_value(text) OVER commonest_first AS usual_spelling,
       first_value(count(*)) OVER commonest_first AS usual_row_count
FROM staging_cells
WHERE text IS NOT NULL AND table_name <> 'product_category_name_translation'
  AND column_name IN ('order_status', 'payment_type', 'product_category_name',
                      'customer_city', 'customer_state', 'seller_city', 'seller_state')
GROUP BY table_name, column_name, text
WINDOW commonest_first AS (
    PARTITION BY table_name, column_name, lower(nfc_normalize(trim(text, ' '))) ORDER BY count(*) DESC, text
)
QUALIFY text <> usual_spelling
