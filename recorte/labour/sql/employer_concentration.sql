SELECT ano, id_municipio, division, count(*) AS employers, sum(size)::BIGINT AS jobs,
    sum(size * size) / (sum(size) * sum(size)) AS hhi, list_sum(max(size, 4)) / sum(size) AS four_largest_share
FROM (
    SELECT ano, id_municipio, left(cnae_2_subclasse, 2) AS division, quantidade_vinculos_ativos::BIGINT AS size
    FROM rais_estabelecimentos
    WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND quantidade_vinculos_ativos > 0
        AND regexp_full_match(cnae_2_subclasse, '[0-9]{7}')
)
GROUP BY ALL
