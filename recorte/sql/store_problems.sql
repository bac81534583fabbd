-- What keeps a store's jobs from starting.
SELECT id_acervo, 'empty_cohort' AS problem, '' AS value FROM acervos ANTI JOIN {{store_codes}} USING (id_acervo)
UNION ALL
SELECT id_acervo, 'bad_code', id_municipio FROM {{store_codes}} WHERE NOT regexp_full_match(id_municipio, '[0-9]{7}')
UNION ALL
SELECT id_acervo, 'bad_mode', validacao_municipios FROM {{store_modes}} WHERE mode NOT IN ('strict', 'warning', 'off')
UNION ALL
SELECT id_acervo, 'bad_batch_size', lote_tamanho::VARCHAR FROM acervos WHERE lote_tamanho < 1
