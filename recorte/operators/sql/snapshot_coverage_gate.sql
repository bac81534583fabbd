SELECT periodo, lote, municipios_faltantes, municipios_faltantes_snapshot FROM {{cells}} WHERE tipo = 'snapshot'
