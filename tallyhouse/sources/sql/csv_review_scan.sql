-- Cuts each file into fields, each with the comma or line end that follows it.
WITH pieces AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                              '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,|\n|$)') AS pieces
    FROM review_files
), fields AS (
    SELECT file_id, place,
           regexp_extract(piece, '(?s)^(?:"((?:[^"]|"")*)"?)?(.*?)(,|\r?\n|)$', ['quoted', 'plain', 'ending']) AS part,
           piece
    FROM (SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM pieces)
), numbered AS (
    SELECT *, count(*) FILTER (ends_with(part.ending, chr(10)))
                  OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM fields
), records AS (
    SELECT file_id, line_no, list(replace(part.quoted, '""', '"') || part.plain ORDER BY place) AS texts,
           1 + count(*) FILTER (part.ending = ',') AS field_count
    FROM numbered
    GROUP BY file_id, line_no
    HAVING bool_or(piece <> part.ending OR part.ending = ',')
), accepted AS (
    SELECT file_id, field_count,
           [if(text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A',
                        '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, text)
            FOR text IN texts] AS v
    FROM records
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
        AND first_value(texts) OVER file = ['review_id', 'order_id', 'review_score', 'review_comment_title',
                                            'review_comment_message', 'review_creation_date', 'review_answer_timestamp']
)
SELECT file_id, v[1] AS review_id, v[2] AS order_id, v[3] AS review_score, v[4] AS review_comment_title,
       v[5] AS review_comment_message, v[6] AS review_creation_date, v[7] AS review_answer_timestamp
FROM accepted
WHERE field_count <= 7
