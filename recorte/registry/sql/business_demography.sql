WITH lives AS (
    SELECT * FROM {{lifespans}} WHERE id_municipio IS NOT NULL AND (closing IS NULL OR closing >= opening)
)
SELECT id_municipio, ano, count(*) FILTER (change = 1) AS openings, count(*) FILTER (change = -1) AS closings,
    (sum(sum(change)) OVER (PARTITION BY id_municipio ORDER BY ano))::BIGINT AS open_at_year_end
FROM (
    SELECT id_municipio, year(opening)::INT AS ano, 1 AS change FROM lives
    UNION ALL SELECT id_municipio, year(closing)::INT, -1 FROM lives WHERE closing IS NOT NULL
)
GROUP BY id_municipio, ano
