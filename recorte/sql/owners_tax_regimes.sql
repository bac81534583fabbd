-- The tax-regime rows of the companies that had an establishment in the cohort at any snapshot.
SELECT * FROM cnpj_simples
SEMI JOIN (FROM cnpj_estabelecimentos SEMI JOIN {{cohort}} USING (id_municipio) WHERE data IS NOT NULL)
    USING (cnpj_basico)
