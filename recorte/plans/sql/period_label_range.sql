SELECT * FROM {{store_periods}} WHERE tipo IN ('movimentacao', 'snapshot')
