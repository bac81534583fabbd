SELECT id_acervo, tipo, lote, periodo, arquivo, stored FROM {{store_cells}} WHERE overwrite OR NOT stored
