SELECT DISTINCT crawl_date, resource, name, url FROM {{scan_listing_entries}}
WHERE url IS NOT NULL AND crawl_date = (SELECT max(crawl_date) FROM api_listings)
