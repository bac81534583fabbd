SELECT tipo, periodo, (row_number() OVER (PARTITION BY tipo ORDER BY periodo))::INT AS position,
    sum(linhas)::BIGINT AS linhas, count(id_municipio) AS municipalities
FROM {{census}}
GROUP BY tipo, periodo
