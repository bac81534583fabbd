-- The rows that an extract stores for each member of the cohort in each period.
SELECT tipo, periodo, id_municipio, position, lote, coalesce(linhas, 0) AS linhas
FROM (SELECT * FROM {{periods}}, {{cohort}})
LEFT JOIN (
    SELECT * FROM {{census}} WHERE tipo <> 'snapshot'
    UNION ALL SELECT 'snapshot', data::VARCHAR, id_municipio, count(*) FROM {{enriched}} GROUP BY ALL
) USING (tipo, periodo, id_municipio)
