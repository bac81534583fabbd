-- Year-end jobs per year, municipality and division.
SELECT ano, id_municipio, left(cnae_2_subclasse, 2) AS division, count(*) AS jobs
FROM rais_vinculos
WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL AND id_municipio IS NOT NULL
    AND regexp_full_match(cnae_2_subclasse, '[0-9]{7}')
GROUP BY ALL
