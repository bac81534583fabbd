SELECT e.*, razao_social, natureza_juridica, qualificacao_responsavel, ente_federativo, capital_social, porte
FROM cnpj_estabelecimentos e LEFT JOIN cnpj_empresas USING (cnpj_basico, data)
