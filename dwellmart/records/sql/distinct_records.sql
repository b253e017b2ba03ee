-- The scraped records without repeats, each with its advert id.
SELECT DISTINCT *, string_split(listing_url, '--')[-1] AS listing_id FROM scraped_listings
