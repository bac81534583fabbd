SELECT *, (sum(net) OVER so_far)::BIGINT AS net_known,
    sum(linhas) OVER so_far / sum(linhas) OVER (PARTITION BY ano, mes) AS share_known
FROM (
    SELECT ano, mes, (year(loaded) - ano) * 12 + month(loaded) - mes AS delay, count(*) AS linhas,
        count(*) FILTER (saldo_movimentacao = 1) - count(*) FILTER (saldo_movimentacao = -1) AS net
    FROM (SELECT *, make_timestamp(epoch_us(carregado_em)) AS loaded FROM caged_movimentacao)
    WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND loaded IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY ano, mes ORDER BY delay)
