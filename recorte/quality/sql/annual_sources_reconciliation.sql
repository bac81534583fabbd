SELECT *, active_links - declared_links AS difference,
    CASE
        WHEN declared_links IS NULL THEN 'links_only'
        WHEN active_links IS NULL THEN 'establishments_only'
        WHEN active_links = declared_links THEN 'equal'
        ELSE 'different'
    END AS status
FROM (SELECT ano, id_municipio, count(*) FILTER (vinculo_ativo_3112 = 1) AS active_links
    FROM rais_vinculos GROUP BY ALL)
FULL JOIN (
    SELECT ano, id_municipio, sum(coalesce(quantidade_vinculos_ativos, 0))::BIGINT AS declared_links
    FROM rais_estabelecimentos
    GROUP BY ALL
) USING (ano, id_municipio)
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL
