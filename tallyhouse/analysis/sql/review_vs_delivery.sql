WITH scored AS (
    SELECT review_score, days, is_late
    FROM clean_order_reviews JOIN delivered_orders USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT review_score, count(*) AS review_count, avg(days) AS average_days, avg(is_late::INTEGER) AS late_share,
       (SELECT corr(review_score, days) FROM scored
        HAVING count(DISTINCT review_score) > 1 AND count(DISTINCT days) > 1) AS overall_correlation
FROM scored
GROUP BY review_score
