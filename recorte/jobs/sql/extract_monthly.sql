SELECT m.*, 'novo_caged' AS regime_caged, lote, printf('%04d-%02d', ano, mes) AS periodo
FROM caged_movimentacao m JOIN {{cohort}} USING (id_municipio)
WHERE ano IS NOT NULL AND mes IS NOT NULL
