WITH RECURSIVE flows AS MATERIALIZED (
    SELECT id_municipio, id_municipio_trabalho AS workplace, count(*) AS links
    FROM rais_vinculos
    WHERE regexp_full_match(id_municipio, '[0-9]{7}') AND regexp_full_match(id_municipio_trabalho, '[0-9]{7}')
        AND id_municipio <> id_municipio_trabalho
    GROUP BY ALL
), dominants AS MATERIALIZED (
    SELECT id_municipio, first(workplace ORDER BY links DESC, workplace) AS dominant FROM flows GROUP BY ALL
), ties AS MATERIALIZED (
    SELECT id_municipio AS one, dominant AS other FROM dominants UNION SELECT dominant, id_municipio FROM dominants
), reached AS (
    SELECT code AS id_municipio, code AS origin FROM (SELECT unnest([id_municipio, workplace]) AS code FROM flows)
    UNION
    SELECT other, origin FROM reached JOIN ties ON one = id_municipio WHERE origin < other
)
SELECT id_municipio, dominant, area, count(*) OVER (PARTITION BY area) AS area_size
FROM (SELECT id_municipio, min(origin) AS area FROM reached GROUP BY ALL) LEFT JOIN dominants USING (id_municipio)
