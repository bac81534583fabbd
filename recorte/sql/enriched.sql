-- The cohort's dated establishments with company and tax attributes.
SELECT
    e.*, razao_social, natureza_juridica, qualificacao_responsavel, ente_federativo, capital_social, porte,
    opcao_simples, data_opcao_simples, data_exclusao_simples, opcao_mei, data_opcao_mei, data_exclusao_mei, lote
FROM cnpj_estabelecimentos e
JOIN {{cohort}} c ON c.id_municipio = e.id_municipio
LEFT JOIN cnpj_empresas company ON company.cnpj_basico = e.cnpj_basico AND company.data = e.data
LEFT JOIN cnpj_simples tax ON tax.cnpj_basico = e.cnpj_basico
WHERE e.data IS NOT NULL
