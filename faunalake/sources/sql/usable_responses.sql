SELECT * FROM {{checked_responses}} WHERE reason IS NULL
