SELECT periodo, lote, linhas FROM {{cells}} WHERE tipo = 'vinculos'
