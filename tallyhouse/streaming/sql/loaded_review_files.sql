SELECT file_id, count(*) // 7 AS loaded_records, count(*) - count(text) AS null_cells,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM csv_review_scan UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE file_id)))
GROUP BY file_id
