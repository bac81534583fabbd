WITH years AS (
    SELECT ano, max(data) AS snapshot, bool_or(source = 1) AS has_links, bool_or(source = 2) AS has_employers,
        bool_or(source = 3) AS has_movements
    FROM (
        SELECT year(data)::INT AS ano, data, 0 AS source FROM cnpj_estabelecimentos
        UNION SELECT ano, NULL, 1 FROM rais_vinculos
        UNION SELECT ano, NULL, 2 FROM rais_estabelecimentos
        UNION SELECT ano, NULL, 3 FROM caged_movimentacao
    )
    WHERE ano IS NOT NULL
    GROUP BY ano
)
SELECT c.id_municipio, y.ano,
    CASE WHEN has_links THEN (
        SELECT count(*) FROM rais_vinculos x
        WHERE x.id_municipio = c.id_municipio AND x.ano = y.ano AND vinculo_ativo_3112 = 1
    ) END AS active_links,
    CASE WHEN has_employers THEN (
        SELECT count(*) FROM rais_estabelecimentos x
        WHERE x.id_municipio = c.id_municipio AND x.ano = y.ano AND quantidade_vinculos_ativos > 0
    ) END AS employers,
    CASE WHEN has_movements THEN (
        SELECT coalesce(sum(saldo_movimentacao), 0)::BIGINT FROM caged_movimentacao x
        WHERE x.id_municipio = c.id_municipio AND x.ano = y.ano AND saldo_movimentacao IN (1, -1)
    ) END AS net_movements,
    snapshot,
    CASE WHEN snapshot IS NOT NULL THEN (
        SELECT count(DISTINCT cnpj) FROM cnpj_estabelecimentos x
        WHERE x.id_municipio = c.id_municipio AND x.data = y.snapshot AND situacao_cadastral = '2'
    ) END AS registered_active
FROM {{cohort}} c, years y
