-- uses: peso_rentals
WITH worded AS (
    SELECT *, regexp_extract_all(upper(split_part(title_address, ',', 1)), '[^\s\pZ\v\x85]+') AS words
    FROM peso_rentals
), located AS (
    -- The house number is the first number after the first word that is not part of the street's name.
    SELECT *, [n FOR n IN range(2, len(words) + 1)
               IF regexp_matches(words[n], '^[0-9]{1,5}($|[^\pL0-9])')
                  AND NOT regexp_matches(array_to_string(words[n:], ' '), '^([0-9]{1,2} DE |[0-9]{1,3} (AL )?[0-9]{3})')
              ][1] AS number_at
    FROM worded
)
SELECT address_zone, regexp_replace(array_to_string(words[:number_at - 1], ' '), ' AL$', '') AS street,
       regexp_extract(words[number_at], '^[0-9]+')::INT // 100 * 100 AS block,
       count(*) AS n_rows, median(per_m2) AS median_per_m2
FROM located
GROUP BY ALL
