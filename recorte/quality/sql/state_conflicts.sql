WITH placed AS (
    SELECT * FROM {{places}} WHERE regexp_full_match(id_municipio, '[0-9]{7}') AND sigla_uf IS NOT NULL
), homes AS (
    SELECT id_municipio, first(sigla_uf ORDER BY n DESC, sigla_uf) AS home_state
    FROM (SELECT id_municipio, sigla_uf, count(*) AS n FROM placed GROUP BY ALL)
    GROUP BY ALL
)
SELECT tipo, id_municipio, sigla_uf, home_state, count(*) AS linhas
FROM placed JOIN homes USING (id_municipio)
WHERE sigla_uf <> home_state
GROUP BY ALL
