SELECT * FROM {{stg_moves}}
