SELECT e.*, lote, ano::VARCHAR AS periodo
FROM rais_estabelecimentos e JOIN {{cohort}} USING (id_municipio)
WHERE ano IS NOT NULL
