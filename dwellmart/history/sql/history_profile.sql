WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM listing_history) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM listing_history) AS n_rows,
       (SELECT count(*) FROM listing_history) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length
FROM (DESCRIBE listing_history) LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
