WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT id_municipio, activity
    FROM (
        SELECT id_municipio, cnae_2_subclasse AS activity, count(*) AS jobs
        FROM rais_vinculos
        WHERE ano = (SELECT max(ano) FROM rais_vinculos) AND vinculo_ativo_3112 = 1 AND id_municipio IS NOT NULL
            AND regexp_full_match(cnae_2_subclasse, '[0-9]{7}')
        GROUP BY ALL
    )
    QUALIFY jobs * sum(jobs) OVER ()
        >= sum(jobs) OVER (PARTITION BY activity) * sum(jobs) OVER (PARTITION BY id_municipio)
), ties AS MATERIALIZED (
    SELECT 'm' || id_municipio AS node, 'a' || activity AS other FROM holdings
    UNION ALL SELECT 'a' || activity, 'm' || id_municipio FROM holdings
), reflections AS (
    SELECT 0 AS step, node, count(*)::DOUBLE AS value FROM ties GROUP BY node
    UNION ALL
    SELECT step + 1, ties.node, avg(value)
    FROM reflections JOIN ties ON ties.other = reflections.node
    WHERE step < 12
    GROUP BY step, ties.node
)
SELECT node[2:] AS id_municipio, (max(value) FILTER (step = 0))::BIGINT AS diversity,
    max(value) FILTER (step = 1) AS mean_ubiquity, max(value) FILTER (step = 12) AS complexity
FROM reflections
WHERE node[1] = 'm'
GROUP BY node
