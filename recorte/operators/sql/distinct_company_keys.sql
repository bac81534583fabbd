SELECT DISTINCT cnpj_basico, data FROM cnpj_estabelecimentos WHERE cnpj_basico IS NOT NULL AND data IS NOT NULL
