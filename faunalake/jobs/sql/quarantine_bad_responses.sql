SELECT DISTINCT response_id, resource, url, status, reason, missing_keys
FROM {{checked_responses}} WHERE reason IS NOT NULL
