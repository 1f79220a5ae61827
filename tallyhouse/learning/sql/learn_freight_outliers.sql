-- Regresses on weight, then on the part of volume that weight does not explain.
WITH charges AS (
    SELECT order_id, order_item_id, product_id, freight_value, freight_value::DOUBLE AS y,
           product_weight_g::DOUBLE AS w,
           product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS v
    FROM clean_order_items JOIN lead_products USING (product_id)
    WHERE freight_value >= 0 AND product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0
      AND product_width_cm > 0
), beyond_weight AS (
    SELECT *,
           y - avg(y) OVER ()
             - if(var_pop(w) OVER () > 0, regr_slope(y, w) OVER (), 0) * (w - avg(w) OVER ()) AS y_left,
           v - avg(v) OVER () - if(var_pop(w) OVER () > 0, regr_slope(v, w) OVER (), 0) * (w - avg(w) OVER ()) AS v_left
    FROM charges
), residuals AS (
    SELECT *, y_left - if(var_pop(v_left) OVER () > 1e-12 * var_pop(v) OVER (), regr_slope(y_left, v_left) OVER (), 0)
                       * v_left AS residual
    FROM beyond_weight
)
SELECT order_id, order_item_id, product_id, freight_value, y - residual AS expected_freight,
       residual / sqrt(avg(residual * residual) OVER ()) AS outlier_score
FROM residuals
QUALIFY sqrt(avg(residual * residual) OVER ()) >= 0.005 AND abs(outlier_score) > 4
