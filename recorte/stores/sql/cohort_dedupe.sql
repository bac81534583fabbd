SELECT id_acervo, coalesce(len(lista_municipios), 0)::INT AS listed, count(id_municipio)::INT AS codes,
    coalesce(string_agg(id_municipio, '|' ORDER BY position), '') AS cohort
FROM acervos LEFT JOIN {{store_codes}} USING (id_acervo)
GROUP BY ALL
