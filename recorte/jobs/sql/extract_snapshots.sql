SELECT * FROM {{enriched}}
