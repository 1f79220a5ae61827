WITH places AS (
    SELECT * FROM raw_sellers s QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY s) = 1
), sales AS (
    SELECT seller_id, count(*) AS total_items, sum(coalesce(price, 0)) AS gmv
    FROM clean_order_items WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT seller_state, (row_number() OVER (PARTITION BY seller_state ORDER BY gmv DESC, seller_id))::INTEGER AS row_no,
       seller_id, seller_city, total_items, gmv,
       sum(gmv) OVER (PARTITION BY seller_state) AS state_gmv, gmv::DOUBLE / nullif(state_gmv, 0) AS state_share
FROM sales LEFT JOIN places USING (seller_id)
QUALIFY row_no <= 5
