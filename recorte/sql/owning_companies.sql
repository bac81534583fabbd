-- The company rows that own an establishment of the cohort at the same snapshot.
SELECT * FROM cnpj_empresas
SEMI JOIN (FROM cnpj_estabelecimentos SEMI JOIN {{cohort}} USING (id_municipio)) USING (cnpj_basico, data)
