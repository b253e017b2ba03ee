WITH edits AS (
    -- DuckDB's parser forgives a trailing comma, which standard JSON does not.
    SELECT DISTINCT edit_id,
           CASE WHEN json_valid(settings) AND regexp_matches(settings, '^\s*\{')
               AND NOT regexp_matches(settings, ',\s*[}\]]')
                THEN settings END AS object
    FROM preference_edits
), last_values AS (
    SELECT edit_id,
           last(value::VARCHAR ORDER BY id) FILTER (key = 'MIN_BATHS') AS baths,
           last(value::VARCHAR ORDER BY id) FILTER (key = 'MIN_DORMS') AS dorms,
           last(value::VARCHAR ORDER BY id) FILTER (key = 'MIN_SUP_M2') AS area
    FROM edits, json_each(object)
    GROUP BY edit_id
), judged AS (
    SELECT edit_id,
           [try_cast(text AS INT) FOR text IN [baths, dorms, area] IF regexp_full_match(text, '[0-9]+')] AS numbers,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN baths || dorms || area IS NULL THEN 'missing_key'
                WHEN list_count(numbers) < 3 THEN 'bad_value'
                ELSE 'ok' END AS verdict
    FROM edits LEFT JOIN last_values USING (edit_id)
)
SELECT edit_id, verdict,
       if(verdict = 'ok', numbers[1], NULL) AS min_baths,
       if(verdict = 'ok', numbers[2], NULL) AS min_dorms,
       if(verdict = 'ok', numbers[3], NULL) AS min_sup_m2
FROM judged
