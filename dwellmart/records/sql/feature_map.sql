-- uses: distinct_records
WITH items AS (
    SELECT record_id, place, item,
           [regexp_replace(part, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
            FOR part IN string_split(item, ':')] AS parts
    FROM distinct_records, unnest(features) WITH ORDINALITY AS _(item, place)
    WHERE item IS NOT NULL
)
SELECT record_id,
       if(len(parts) = 2, parts[1], item) AS feature_key,
       if(len(parts) = 2, parts[2], NULL) AS feature_value,
       len(parts) != 2 AS is_flag
FROM items
QUALIFY place = max(place) OVER (PARTITION BY record_id, feature_key)
