SELECT periodo, lote FROM {{cells}} WHERE tipo = 'estabelecimentos' QUALIFY lote > max(lote) OVER () // 2
