WITH spells AS (
    SELECT ano, id_municipio, mes_admissao AS starts, if(vinculo_ativo_3112 = 0, mes_desligamento, NULL) AS ends
    FROM rais_vinculos
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL
        AND coalesce(mes_admissao, 1) BETWEEN 1 AND 12
        AND (vinculo_ativo_3112 = 1
            OR vinculo_ativo_3112 = 0 AND mes_desligamento BETWEEN coalesce(mes_admissao, 1) AND 12)
)
SELECT ano, id_municipio, mes::INT AS mes,
    count(*) FILTER (starts = mes) AS hired,
    count(*) FILTER (ends = mes) AS separated,
    count(*) FILTER ((starts IS NULL OR starts <= mes) AND (ends IS NULL OR ends > mes)) AS jobs
FROM spells, range(1, 13) AS months(mes)
GROUP BY ALL
