SELECT id_acervo, tipo, arquivo, lote,
    try_cast(regexp_extract(nome_arquivo, 'lote.._(....)[_.]', 1) AS INT) AS ano,
    try_cast(regexp_extract(nome_arquivo, 'lote.._...._(..)', 1) AS INT) AS mes,
    nullif(regexp_extract(nome_arquivo, '....-..-..'), '') AS snapshot
FROM {{candidates}}
WHERE lote IS NOT NULL
