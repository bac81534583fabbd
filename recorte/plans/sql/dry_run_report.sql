SELECT title AS base, periods AS itens_temporais, lotes, if(tipo = 'snapshot', periods, periods * lotes) AS consultas,
    periods * lotes AS particoes_previstas, bytes_estimados,
    coalesce(printf('%.3f GB', bytes_estimados / 1024 ** 3), 'indisponível') AS gb_estimados
FROM (
    SELECT tipo, count(*) AS periods, (SELECT count(DISTINCT lote) FROM {{cohort}}) AS lotes,
        if(count(dated) = count(*), sum(dated) + max(undated), NULL)::BIGINT AS bytes_estimados
    FROM {{period_bytes}}
    GROUP BY tipo
)
JOIN {{datasets}} USING (tipo)
