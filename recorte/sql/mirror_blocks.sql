-- The blocks of 500 rows that each source table has in each period, in the order of its key.
SELECT tabela, periodo, (position - 1) // 500 + 1 AS block, count(*) AS linhas, count(*) - count(key) AS null_keys,
    min(key) AS min_key, max(key) AS max_key
FROM (
    SELECT *, row_number() OVER (PARTITION BY tabela, periodo ORDER BY key NULLS FIRST) AS position
    FROM (
        SELECT tabela, periodo, id_municipio AS key FROM {{source_rows}} JOIN {{datasets}} USING (tipo)
        UNION ALL SELECT 'cnpj_empresas', data::VARCHAR, cnpj_basico FROM cnpj_empresas
        UNION ALL SELECT 'cnpj_simples', NULL, cnpj_basico FROM cnpj_simples
    )
)
GROUP BY ALL
