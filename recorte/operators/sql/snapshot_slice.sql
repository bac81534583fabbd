SELECT * FROM cnpj_estabelecimentos SEMI JOIN {{cohort}} USING (id_municipio) WHERE data IS NOT NULL
