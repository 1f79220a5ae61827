WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text,
           row_number() OVER (ORDER BY turn NULLS LAST, role NULLS LAST, coalesce(text, '')) AS place
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       sum(length('[INST]' || role || '[/INST]' || text || '</s>')
           + len(regexp_extract_all(role || ' ' || text, '\\|</?s>|\[/?INST\]')))::BIGINT AS formatted_chars
FROM turns GROUP BY conv_id
