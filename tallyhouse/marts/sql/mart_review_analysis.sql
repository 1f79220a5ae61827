SELECT review_score, count(*) AS review_count FROM clean_order_reviews GROUP BY ALL
