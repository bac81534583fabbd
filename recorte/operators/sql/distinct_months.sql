SELECT periodo FROM {{periods}} WHERE tipo = 'movimentacao'
