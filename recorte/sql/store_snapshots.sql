-- Each store's snapshots with a pending batch, and the source rows of its whole cohort there.
SELECT id_acervo, periodo, pending_batches, coalesce(linhas, 0)::BIGINT AS linhas
FROM (
    SELECT id_acervo, periodo, count(*) AS pending_batches
    FROM {{store_cells}}
    WHERE tipo = 'snapshot' AND (overwrite OR NOT stored)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT id_acervo, periodo, sum(linhas) AS linhas
    FROM {{store_codes}} JOIN {{census}} USING (id_municipio)
    WHERE tipo = 'snapshot'
    GROUP BY ALL
) USING (id_acervo, periodo)
