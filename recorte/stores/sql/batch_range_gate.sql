SELECT DISTINCT id_acervo, lote
FROM {{candidates}} JOIN {{valid_stores}} USING (id_acervo)
WHERE lote NOT BETWEEN 1 AND lotes
