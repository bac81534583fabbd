SELECT ano, id_municipio,
    (row_number() OVER (PARTITION BY ano, id_municipio ORDER BY net DESC, admissions DESC, cbo_2002))::INT AS position,
    cbo_2002, admissions, net, hiring_pay
FROM (
    SELECT ano, id_municipio, cbo_2002, count(*) FILTER (saldo_movimentacao = 1) AS admissions,
        sum(saldo_movimentacao)::BIGINT AS net,
        avg(salario_mensal) FILTER (saldo_movimentacao = 1 AND isfinite(salario_mensal) AND salario_mensal > 0)
            AS hiring_pay
    FROM caged_movimentacao
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND regexp_full_match(cbo_2002, '[0-9]{6}')
        AND saldo_movimentacao IN (1, -1)
    GROUP BY ALL
)
WHERE net > 0
QUALIFY position <= 5
