-- The four datasets in order.
SELECT * FROM (VALUES
    (1, 'RAIS', 'vinculos', 'RAIS vinculos', 'rais_vinculos', 'rais/vinculos', 'rais_vinculos'),
    (2, 'RAIS', 'estabelecimentos', 'RAIS estabelecimentos', 'rais_estabelecimentos', 'rais/estabelecimentos',
        'rais_estabelecimentos'),
    (3, 'Novo CAGED', 'movimentacao', 'Novo CAGED', 'caged_movimentacao', 'caged', 'novo_caged'),
    (4, 'CNPJ', 'snapshot', 'CNPJ', 'cnpj_estabelecimentos', 'cnpj', 'cnpj')
) AS datasets(turn, base, tipo, title, tabela, folder, prefix)
