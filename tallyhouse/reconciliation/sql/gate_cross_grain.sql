WITH checks(check_name, wanted, found, tolerance, is_blocking) AS (
    SELECT 'Category GMV', gmv, (SELECT sum(gmv) FROM mart_category_sales), 0.10, true FROM mart_order_kpis
    UNION ALL SELECT 'Monthly GMV', gmv, (SELECT sum(gmv) FROM mart_monthly_sales), 0.10, true FROM mart_order_kpis
    UNION ALL SELECT 'Monthly Orders', total_orders, (SELECT sum(total_orders)::BIGINT FROM mart_monthly_sales), 0, true
              FROM mart_order_kpis
    UNION ALL SELECT 'Payment Total', sum(payment_value), (SELECT sum(total_payment_value) FROM mart_payment_analysis),
                     0.10, false
              FROM clean_order_payments
    UNION ALL SELECT 'Customer Orders', total_orders, (SELECT sum(total_orders)::BIGINT FROM mart_customer_analysis),
                     0, false
              FROM mart_order_kpis
)
SELECT check_name, coalesce(wanted, 0) AS expected, coalesce(found, 0) AS actual, actual - expected AS difference,
       abs(difference) <= tolerance AS passed, is_blocking
FROM checks
