SELECT order_id,
       CASE WHEN regexp_full_match(order_item_id, ' *-?\d{1,9} *') THEN order_item_id::INTEGER END AS order_item_id,
       product_id, seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND NOT starts_with(trim(shipping_limit_date), '0000')
            THEN try_cast(trim(shipping_limit_date) AS TIMESTAMP) END AS shipping_limit_date,
       CASE WHEN regexp_full_match(COLUMNS('price|freight_value'), ' *-?\d{1,12}(\.\d+)? *')
            THEN COLUMNS('price|freight_value')::DECIMAL(18, 2) END
FROM raw_order_items
