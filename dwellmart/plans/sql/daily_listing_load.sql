-- The record load, applied to the records that the pages give.
-- uses: page_records AS scraped_listings, scraped_records_load
SELECT * FROM scraped_records_load
