-- All the pairs of which the near-duplicate search may miss a few.
-- uses: first_listing_rows
WITH texts AS (
    SELECT min(listing_id) AS id, regexp_extract_all(strip_accents(lower(description_content)), '[\pL\p{Nd}]+') AS words
    FROM first_listing_rows
    GROUP BY description_content
), sets AS (
    SELECT id, list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS triples
    FROM texts
    WHERE len(words) >= 20
), members AS (
    SELECT id, len(triples) AS size, unnest(triples) AS triple FROM sets
)
SELECT a.id AS listing_id_a, b.id AS listing_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.triple = b.triple AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING similarity >= 0.8
