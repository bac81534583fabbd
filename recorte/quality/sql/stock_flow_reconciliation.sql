WITH events AS (
    SELECT ano + 1 AS ano, id_municipio, 'before' AS kind FROM rais_vinculos WHERE vinculo_ativo_3112 = 1
    UNION ALL SELECT ano, id_municipio, 'after' FROM rais_vinculos WHERE vinculo_ativo_3112 = 1
    UNION ALL SELECT ano, id_municipio, 'in' FROM caged_movimentacao WHERE saldo_movimentacao = 1
    UNION ALL SELECT ano, id_municipio, 'out' FROM caged_movimentacao WHERE saldo_movimentacao = -1
)
SELECT ano, id_municipio,
    count(*) FILTER (kind = 'before') AS stock_before, count(*) FILTER (kind = 'after') AS stock_after,
    count(*) FILTER (kind = 'in') AS admissions, count(*) FILTER (kind = 'out') AS separations,
    stock_after - stock_before - admissions + separations AS unexplained,
    least(admissions, separations) / nullif((stock_before + stock_after) / 2, 0) AS turnover
FROM events
WHERE id_municipio IS NOT NULL
    AND ano IN (SELECT ano FROM caged_movimentacao)
    AND ano IN (SELECT ano FROM rais_vinculos)
    AND ano - 1 IN (SELECT ano FROM rais_vinculos)
GROUP BY ano, id_municipio
