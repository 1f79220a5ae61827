SELECT review_id, order_id,
       CASE WHEN regexp_full_match(review_score, ' *-?\d{1,9} *') THEN review_score::INTEGER END AS review_score,
       review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(COLUMNS('_(date|timestamp)$'),
                                   ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND NOT starts_with(trim(COLUMNS('_(date|timestamp)$')), '0000')
            THEN try_cast(trim(COLUMNS('_(date|timestamp)$')) AS TIMESTAMP) END
FROM raw_order_reviews
