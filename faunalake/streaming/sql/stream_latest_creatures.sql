SELECT id, name, height, weight, response_id, fetched_at FROM {{creature_documents}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
