-- Every feature read in each possible way; a record without features has one row of nulls.
-- uses: distinct_records, feature_map
WITH matched AS (
    SELECT *, regexp_extract(feature_value, '^([0-9,.]+)[\s\pZ]*([^\s\pZ]+)', ['number', 'unit']) AS measure,
           regexp_extract(feature_value, '^([^0-9]+)([0-9]+(?:[,.][0-9]+)?)', ['currency', 'number']) AS money
    FROM (SELECT record_id, listing_price FROM distinct_records) LEFT JOIN feature_map USING (record_id)
)
SELECT record_id, listing_price, feature_key, feature_value,
       is_flag OR lower(feature_value) NOT IN ('', 'no', 'false', '0') AS offered,
       CASE WHEN is_flag THEN 1
            WHEN regexp_full_match(feature_value, '[+-]?[0-9]+') THEN try_cast(feature_value AS INT) END AS quantity,
       try_cast(trunc(try_cast(replace(replace(measure.number, '.', ''), ',', '.') AS DOUBLE)) AS INT) AS area,
       if(area IS NULL, NULL, measure.unit) AS unit,
       try_cast(regexp_replace(money.number, '[,.]', '') AS BIGINT) AS amount,
       if(amount IS NULL, NULL, replace(regexp_replace(money.currency, '[\s\pZ]+$', ''), '$', 'ARS')) AS currency
FROM matched
