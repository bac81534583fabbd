SELECT base, tipo, lote, periodo, particao, linhas, municipios_faltantes FROM {{cells}} WHERE base = 'RAIS'
