WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT doc_id, line_no, line,
           translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), judged AS (
    SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS is_kept FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT is_kept) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_kept), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
