SELECT tipo, reason, count(*) AS linhas, count(*) / sum(count(*)) OVER (PARTITION BY tipo) AS share
FROM (
    SELECT tipo,
        CASE
            WHEN periodo IS NULL THEN 'no_period'
            WHEN id_municipio IS NULL THEN 'no_code'
            WHEN NOT regexp_full_match(id_municipio, '[0-9]{7}') THEN 'bad_code'
            ELSE 'routable'
        END AS reason
    FROM {{source_rows}}
)
GROUP BY tipo, reason
