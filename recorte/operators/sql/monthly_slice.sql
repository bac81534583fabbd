SELECT * FROM caged_movimentacao SEMI JOIN {{cohort}} USING (id_municipio) WHERE ano IS NOT NULL AND mes IS NOT NULL
