SELECT id_acervo, tipo FROM acervos, {{datasets}} EXCEPT SELECT id_acervo, tipo FROM {{store_periods}}
