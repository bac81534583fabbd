SELECT base, tipo, lote, periodo, linhas, true AS verified FROM {{cells}} WHERE linhas > 0
