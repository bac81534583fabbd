SELECT id_acervo, title AS base, periods AS itens_temporais, lotes::BIGINT AS lotes,
    if(tipo = 'snapshot', periods, periods * lotes) AS consultas, periods * lotes AS particoes_previstas,
    bytes_estimados, coalesce(printf('%.3f GB', bytes_estimados / 1024 ** 3), 'indisponível') AS gb_estimados
FROM (
    SELECT id_acervo, tipo, count(*) AS periods,
        if(count(dated) = count(*), sum(dated) + max(undated), NULL)::BIGINT AS bytes_estimados
    FROM {{store_periods}} JOIN {{period_bytes}} USING (tipo, periodo)
    GROUP BY ALL
)
JOIN {{valid_stores}} USING (id_acervo)
JOIN {{datasets}} USING (tipo)
