-- uses: distinct_records, feature_readings
WITH newest AS (
    SELECT listing_id, record_id FROM distinct_records
    WHERE listing_id != '' AND len(features) > 0
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY run_ts DESC, record_id DESC) = 1
), scraped AS (
    SELECT listing_id, count(*) FILTER (offered AND feature_key = 'Balcón') > 0 AS balcony_ind,
           any_value(feature_value) FILTER (feature_key = 'Orientación') AS orientation
    FROM newest LEFT JOIN feature_readings USING (record_id)
    GROUP BY listing_id
)
SELECT listing_history.*, balcony_ind, orientation FROM listing_history LEFT JOIN scraped USING (listing_id)
