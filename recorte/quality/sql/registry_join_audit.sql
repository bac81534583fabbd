SELECT data, count(*) AS linhas,
    count(*) FILTER (c = 0) AS no_company, count(*) FILTER (c > 1) AS many_companies,
    count(*) FILTER (t = 0) AS no_tax, count(*) FILTER (t > 1) AS many_tax,
    sum(greatest(c, 1) * greatest(t, 1))::BIGINT AS enriched_rows
FROM (
    SELECT data,
        (SELECT count(*) FROM cnpj_empresas x WHERE x.cnpj_basico = e.cnpj_basico AND x.data = e.data) AS c,
        (SELECT count(*) FROM cnpj_simples x WHERE x.cnpj_basico = e.cnpj_basico) AS t
    FROM cnpj_estabelecimentos e
    WHERE data IS NOT NULL
)
GROUP BY data
