WITH months AS (
    SELECT id_municipio, ano, mes, count(*) FILTER (saldo_movimentacao = 1) AS admissions,
        count(*) FILTER (saldo_movimentacao = -1) AS separations, sum(saldo_movimentacao)::BIGINT AS net
    FROM caged_movimentacao
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND saldo_movimentacao IN (1, -1)
    GROUP BY ALL
)
SELECT a.*, (sum(b.net) FILTER (b.ano = a.ano))::BIGINT AS net_year_to_date, sum(b.net)::BIGINT AS net_12_months
FROM months a
JOIN months b ON b.id_municipio = a.id_municipio AND (a.ano - b.ano) * 12 + a.mes - b.mes BETWEEN 0 AND 11
GROUP BY ALL
