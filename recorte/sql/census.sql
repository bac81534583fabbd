-- Source rows per dataset, period and municipality.
SELECT tipo, periodo, id_municipio, count(*) AS linhas FROM {{source_rows}} WHERE periodo IS NOT NULL GROUP BY ALL
