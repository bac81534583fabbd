SELECT id_acervo, tipo, count(periodo) AS periods, min(periodo) AS first_period, max(periodo) AS last_period,
    count(periodo) = 0 AS fails
FROM (SELECT id_acervo, tipo FROM acervos, {{datasets}}) LEFT JOIN {{store_periods}} USING (id_acervo, tipo)
GROUP BY ALL
