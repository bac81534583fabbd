SELECT key, data, count(*) AS keys, count(*) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys, sum(n - 1)::BIGINT AS surplus_rows
FROM (
    SELECT 'cnpj' AS key, data, cnpj AS value, count(*) AS n, count(DISTINCT e) AS variants
    FROM cnpj_estabelecimentos e
    GROUP BY ALL
    UNION ALL
    SELECT 'cnpj_basico', data, cnpj_basico, count(*), count(DISTINCT c) FROM cnpj_empresas c GROUP BY ALL
)
WHERE data IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
