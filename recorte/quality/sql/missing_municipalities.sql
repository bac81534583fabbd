WITH series AS (
    SELECT *, count(*) FILTER (linhas > 0) OVER (PARTITION BY tipo, id_municipio ORDER BY periodo) AS sightings
    FROM {{member_rows}}
)
SELECT tipo, periodo, id_municipio, lote,
    min(periodo) OVER gap AS gap_start, max(periodo) OVER gap AS gap_end, count(*) OVER gap AS gap_periods
FROM series
WHERE linhas = 0
WINDOW gap AS (PARTITION BY tipo, id_municipio, sightings)
