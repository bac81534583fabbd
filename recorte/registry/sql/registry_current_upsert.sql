SELECT cnpj, id_municipio, situacao_cadastral, data_situacao_cadastral, cnae_fiscal_principal,
    min(data) OVER (PARTITION BY cnpj) AS first_seen, data AS last_seen
FROM cnpj_estabelecimentos
WHERE cnpj IS NOT NULL AND data IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY data DESC, data_situacao_cadastral DESC NULLS LAST, situacao_cadastral DESC NULLS LAST,
        id_municipio DESC NULLS LAST, cnae_fiscal_principal DESC NULLS LAST
) = 1
