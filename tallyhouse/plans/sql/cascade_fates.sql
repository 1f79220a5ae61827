-- What the strict cascade does with each staging row. No chain of foreign keys is longer than two.
WITH valid AS (
    SELECT row_id, row_number() OVER (PARTITION BY table_name, key_texts ORDER BY texts, row_id) = 1 AS is_lead
    FROM staging_rows
    WHERE row_id NOT IN (SELECT row_id FROM row_failures WHERE severity = 'HIGH' AND quality_dimension <> 'REFERENTIAL')
), lead_cells AS (
    SELECT * FROM staging_cells JOIN valid USING (row_id) WHERE is_lead
), links AS (
    SELECT c.row_id, p.row_id AS parent_id
    FROM lead_cells c
    JOIN foreign_keys k ON k.child = c.table_name AND k.column_name = c.column_name
    LEFT JOIN lead_cells p ON p.table_name = k.parent AND p.column_name = c.column_name AND p.text = c.text
), orphans AS (
    SELECT row_id FROM links
    WHERE parent_id IS NULL OR parent_id IN (SELECT row_id FROM links WHERE parent_id IS NULL)
)
SELECT table_name, row_json, texts,
       CASE WHEN is_lead IS NULL THEN 'invalid' WHEN NOT is_lead THEN 'duplicate'
            WHEN row_id IN (SELECT row_id FROM orphans) THEN 'orphan' ELSE 'kept' END AS fate
FROM staging_rows LEFT JOIN valid USING (row_id)
