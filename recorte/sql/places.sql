-- The dataset, municipality and state of every source row.
SELECT 'vinculos' AS tipo, id_municipio, sigla_uf FROM rais_vinculos
UNION ALL SELECT 'estabelecimentos', id_municipio, sigla_uf FROM rais_estabelecimentos
UNION ALL SELECT 'movimentacao', id_municipio, sigla_uf FROM caged_movimentacao
UNION ALL SELECT 'snapshot', id_municipio, sigla_uf FROM cnpj_estabelecimentos
