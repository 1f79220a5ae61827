WITH earlier AS (
    SELECT order_id, to_json(raw) AS old FROM lead_orders
), later AS (
    SELECT order_id, to_json(u) AS new FROM updated_export u
), compared AS (
    SELECT old, new, [name FOR name IN json_keys(old) IF (old ->> name) IS DISTINCT FROM (new ->> name)] AS differing
    FROM earlier FULL JOIN later USING (order_id)
)
SELECT CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN len(differing) = 0 THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN new IS NOT NULL AND len(differing) > 0 THEN array_to_string(differing, ', ') END AS changed_columns,
       count(*) AS key_count
FROM compared
GROUP BY ALL
