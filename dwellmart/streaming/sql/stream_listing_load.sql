-- uses: daily_listing_load
SELECT * FROM daily_listing_load
