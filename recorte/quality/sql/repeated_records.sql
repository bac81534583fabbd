WITH distinct_rows AS (
    SELECT 'vinculos' AS tipo, ano::VARCHAR AS periodo, copies
    FROM (SELECT *, count(*) AS copies FROM rais_vinculos GROUP BY ALL)
    UNION ALL
    SELECT 'estabelecimentos', ano::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM rais_estabelecimentos GROUP BY ALL)
    UNION ALL
    SELECT 'movimentacao', printf('%04d-%02d', ano, mes), copies
    FROM (SELECT *, count(*) AS copies FROM caged_movimentacao GROUP BY ALL)
    UNION ALL
    SELECT 'snapshot', data::VARCHAR, copies
    FROM (SELECT *, count(*) AS copies FROM cnpj_estabelecimentos GROUP BY ALL)
)
SELECT tipo, periodo, sum(copies)::BIGINT AS linhas, count(*) AS distinct_rows,
    count(*) FILTER (copies > 1) AS repeated_rows, max(copies) AS max_copies
FROM distinct_rows
WHERE periodo IS NOT NULL
GROUP BY ALL
