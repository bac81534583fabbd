-- The cleaned list of every store with a usable batch size, in batches.
SELECT id_acervo, id_municipio, position, ((position - 1) // coalesce(lote_tamanho, 5) + 1)::INT AS lote
FROM {{store_codes}} JOIN acervos USING (id_acervo)
WHERE coalesce(lote_tamanho, 5) >= 1
