WITH jobs AS (
    SELECT ano, id_municipio, coalesce(id_municipio_trabalho, id_municipio) AS workplace
    FROM rais_vinculos
    WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL AND id_municipio IS NOT NULL
)
SELECT ano, id_municipio, coalesce(declared, 0) AS declared, coalesce(sent, 0) AS sent,
    coalesce(received, 0) AS received, coalesce(worked, 0) AS worked
FROM (
    SELECT ano, id_municipio, count(*) AS declared, count(*) FILTER (workplace <> id_municipio) AS sent
    FROM jobs
    GROUP BY ALL
)
FULL JOIN (
    SELECT ano, workplace AS id_municipio, count(*) AS worked,
        count(*) FILTER (workplace <> jobs.id_municipio) AS received
    FROM jobs
    GROUP BY ano, workplace
) USING (ano, id_municipio)
