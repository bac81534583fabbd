SELECT periodo, lote, municipios_faltantes FROM {{cells}} WHERE tipo = 'movimentacao'
