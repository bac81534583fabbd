SELECT * FROM {{store_periods}} WHERE tipo IN ('vinculos', 'estabelecimentos')
