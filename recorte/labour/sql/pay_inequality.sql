SELECT ano, id_municipio, n AS jobs,
    max(pay) FILTER (place = (n + 9) // 10) AS p10,
    max(pay) FILTER (place = (n + 1) // 2) AS p50,
    max(pay) FILTER (place = (9 * n + 9) // 10) AS p90,
    if(min(pay) = max(pay), 0, sum((2 * place - n - 1) * pay) / (n * sum(pay))) AS gini
FROM (
    SELECT ano, id_municipio, valor_remuneracao_media AS pay, count(*) OVER (PARTITION BY ano, id_municipio) AS n,
        row_number() OVER (PARTITION BY ano, id_municipio ORDER BY valor_remuneracao_media) AS place
    FROM rais_vinculos
    WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL AND id_municipio IS NOT NULL
        AND isfinite(valor_remuneracao_media) AND valor_remuneracao_media > 0
)
GROUP BY ano, id_municipio, n
