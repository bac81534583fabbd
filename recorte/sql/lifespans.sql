-- Each establishment of the latest snapshot that has a real opening date.
SELECT data, cnpj,
    min(data_inicio_atividade) AS opening,
    min(data_situacao_cadastral) FILTER (situacao_cadastral = '8') AS closing,
    min(id_municipio) AS id_municipio,
    left(min(cnae_fiscal_principal) FILTER (regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')), 2) AS division
FROM {{latest_registry}}
WHERE cnpj IS NOT NULL
GROUP BY data, cnpj
HAVING opening > DATE '1900-01-01'
