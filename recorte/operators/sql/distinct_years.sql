SELECT * FROM {{periods}} WHERE tipo IN ('vinculos', 'estabelecimentos')
