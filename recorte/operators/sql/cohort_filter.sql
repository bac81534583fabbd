SELECT * FROM rais_vinculos SEMI JOIN {{cohort}} USING (id_municipio)
