SELECT * EXCLUDE (crawl_date, fetched_at) FROM {{creature_documents}}
