SELECT e.*, lote, data::VARCHAR AS periodo
FROM cnpj_estabelecimentos e JOIN {{cohort}} USING (id_municipio)
WHERE data IS NOT NULL
