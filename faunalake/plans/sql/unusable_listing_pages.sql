SELECT listing_id, crawl_date, resource, url, status, reason
FROM {{checked_pages}} WHERE reason IS NOT NULL
