WITH judged AS (
    SELECT product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           product_weight_g + product_length_cm + product_height_cm + product_width_cm IS NULL AS incomplete,
           coalesce(product_weight_g <= 0, false) AS underweight
    FROM typed_products
    WHERE product_id IS NOT NULL
)
SELECT * EXCLUDE (incomplete, underweight),
       bool_or(incomplete) OVER (PARTITION BY product_id) AS has_missing_dims,
       bool_or(underweight) OVER (PARTITION BY product_id) AS has_bad_weight
FROM judged
WHERE incomplete OR underweight
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY incomplete DESC, product_weight_g, product_length_cm,
                                                            product_height_cm, product_width_cm) = 1
