SELECT id_acervo, tipo, lote, periodo, arquivo FROM {{store_cells}}
