WITH ends AS (
    SELECT *, if(ano = min(ano) OVER (), jobs, 0) AS at_start, if(ano = max(ano) OVER (), jobs, 0) AS at_end
    FROM {{division_jobs}}
), grown AS (
    SELECT *, sum(at_end) OVER () / sum(at_start) OVER () AS country_growth,
        sum(at_end) OVER (PARTITION BY division) / nullif(sum(at_start) OVER (PARTITION BY division), 0) AS growth
    FROM ends
    WHERE at_start + at_end > 0
)
SELECT id_municipio, sum(at_start)::BIGINT AS jobs_start, sum(at_end)::BIGINT AS jobs_end,
    sum(at_start) * max(country_growth) AS expected_national, coalesce(sum(at_start * growth), 0) AS expected_mix
FROM grown
GROUP BY id_municipio
