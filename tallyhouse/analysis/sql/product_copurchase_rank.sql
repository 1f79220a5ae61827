WITH RECURSIVE nodes AS (
    SELECT product_id, count(*) AS neighbour_count, sum(weight)::BIGINT AS total_weight, count(*) OVER () AS n
    FROM product_links GROUP BY product_id
), scores(iteration, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / n + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN nodes USING (product_id) JOIN product_links USING (product_id)
    WHERE iteration < 15
    GROUP BY iteration, neighbour, n
)
SELECT product_id, neighbour_count, total_weight, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 15
