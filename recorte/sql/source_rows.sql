-- The dataset, period and municipality of every source row.
SELECT 'vinculos' AS tipo, ano::VARCHAR AS periodo, id_municipio FROM rais_vinculos
UNION ALL SELECT 'estabelecimentos', ano::VARCHAR, id_municipio FROM rais_estabelecimentos
UNION ALL SELECT 'movimentacao', printf('%04d-%02d', ano, mes), id_municipio FROM caged_movimentacao
UNION ALL SELECT 'snapshot', data::VARCHAR, id_municipio FROM cnpj_estabelecimentos
