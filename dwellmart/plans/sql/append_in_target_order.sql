-- uses: typed_listing_records
WITH target AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE listing_history)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_listing_records)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, ordinal, (SELECT count(*) FROM typed_listing_records) AS n_rows,
       (SELECT count(*) FROM typed_listing_records) - count(value) AS n_null, count(DISTINCT value) AS n_distinct
FROM target LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal
