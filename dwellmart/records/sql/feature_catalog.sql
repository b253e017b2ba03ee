-- uses: distinct_records, feature_map
SELECT feature_key, count(*) AS n_records, count(*) FILTER (is_flag) AS n_flags,
       count(DISTINCT listing_url) AS n_urls, count(DISTINCT feature_value) AS n_values,
       first(feature_value ORDER BY uses DESC, feature_value) FILTER (NOT is_flag) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY feature_key, feature_value) AS uses FROM feature_map)
JOIN distinct_records USING (record_id)
GROUP BY feature_key
