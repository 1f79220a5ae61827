WITH customer_lines AS (
    SELECT total_gmv FROM report_customer_types UNION ALL SELECT total_gmv FROM report_customer_detail
)
SELECT 1 AS section_no, 'Executive Summary' AS section, 8::BIGINT AS row_count, NULL::DECIMAL(38, 2) AS control_total
UNION ALL SELECT 2, 'Monthly Sales', count(*), sum(gmv) FROM mart_monthly_sales
UNION ALL SELECT 3, 'Category Analysis', count(*), sum(gmv) FROM mart_category_sales
UNION ALL SELECT 4, 'Payment Analysis', count(*), sum(total_payment_value) FROM mart_payment_analysis
UNION ALL SELECT 5, 'Customer Analysis', count(*), sum(total_gmv) FROM customer_lines
UNION ALL SELECT 6, 'Review Analysis', count(*), sum(review_count)::BIGINT FROM mart_review_analysis
UNION ALL SELECT 7, 'Order Status', count(*), sum(total_orders)::BIGINT FROM mart_order_status
UNION ALL SELECT 8, 'Data Quality', 6, NULL
UNION ALL SELECT 9, 'Source Data', 8, NULL
