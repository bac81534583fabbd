SELECT * EXCLUDE (lote) FROM {{enriched}}
