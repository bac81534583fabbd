WITH rates AS (
    SELECT ano, sigla_uf, cbo_2002, sexo = '2' AS woman, valor_remuneracao_media / quantidade_horas_contratadas AS rate
    FROM rais_vinculos
    WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL AND sigla_uf IS NOT NULL AND sexo IN ('1', '2')
        AND isfinite(valor_remuneracao_media) AND valor_remuneracao_media > 0 AND quantidade_horas_contratadas > 0
)
SELECT ano, sigla_uf, count(*) FILTER (woman) AS women, count(*) FILTER (NOT woman) AS men,
    avg(rate) FILTER (woman) / avg(rate) FILTER (NOT woman) AS raw_ratio,
    count(mens_rate) FILTER (woman) AS matched_women,
    sum(rate) FILTER (woman AND mens_rate IS NOT NULL) / sum(mens_rate) FILTER (woman) AS matched_ratio
FROM rates
LEFT JOIN (SELECT ano, sigla_uf, cbo_2002, avg(rate) AS mens_rate FROM rates WHERE NOT woman GROUP BY ALL)
    USING (ano, sigla_uf, cbo_2002)
GROUP BY ano, sigla_uf
HAVING women > 0 AND men > 0
