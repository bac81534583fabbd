WITH counts AS (
    SELECT id_municipio, ano, mes, count(*) AS linhas
    FROM caged_movimentacao
    WHERE ano IS NOT NULL AND mes IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT id_municipio, ano, mes, coalesce(linhas, 0) AS linhas
    FROM (SELECT * FROM {{cohort}}, (SELECT DISTINCT ano, mes FROM counts))
    LEFT JOIN counts USING (id_municipio, ano, mes)
), compared AS (
    SELECT *, median(linhas) OVER earlier AS baseline
    FROM series
    WINDOW earlier AS (PARTITION BY id_municipio ORDER BY ano, mes ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 6
)
SELECT *,
    CASE
        WHEN abs(linhas - baseline) < 10 THEN 'normal'
        WHEN linhas <= baseline / 2 THEN 'low'
        WHEN linhas >= baseline * 1.5 THEN 'high'
        ELSE 'normal'
    END AS flag
FROM compared
