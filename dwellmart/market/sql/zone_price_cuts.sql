-- uses: distinct_records, feature_map
WITH prices AS (
    SELECT listing_id, address_zone, run_ts, record_id,
           regexp_extract(regexp_replace(feature_value, ',[0-9]{4}.*', ''),
                          '^([^0-9]+)([0-9]+(?:[.,][0-9]{3})*)', ['currency', 'number']) AS parts,
           replace(regexp_replace(parts['currency'], '[\s\pZ]+$', ''), '$', 'ARS') AS spelling,
           if(spelling = 'UARSS', 'USD', spelling) AS currency,
           try_cast(replace(parts['number'], '.', '') AS BIGINT) AS amount
    FROM distinct_records JOIN feature_map USING (record_id)
    WHERE feature_key = 'Precio' AND listing_price IS DISTINCT FROM 'Consultar precio'
), adverts AS (
    SELECT last(address_zone ORDER BY run_ts, record_id) AS zone,
           last(amount ORDER BY run_ts, record_id) / first(amount ORDER BY run_ts, record_id) AS ratio
    FROM prices
    WHERE amount > 1 AND listing_id != '' AND address_zone IS NOT NULL
    GROUP BY listing_id, currency
    HAVING min(run_ts) < max(run_ts)
)
SELECT zone AS address_zone, count(*) AS n_followed, count(*) FILTER (ratio < 1) AS n_cut,
       count(*) FILTER (ratio > 1) AS n_raised, avg(1 - ratio) FILTER (ratio < 1) AS mean_cut
FROM adverts
GROUP BY zone
