SELECT e.*, opcao_simples, data_opcao_simples, data_exclusao_simples, opcao_mei, data_opcao_mei, data_exclusao_mei
FROM cnpj_estabelecimentos e LEFT JOIN cnpj_simples USING (cnpj_basico)
