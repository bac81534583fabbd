SELECT base, tipo, lote, periodo, linhas, municipios_faltantes FROM {{cells}}
