SELECT tipo, periodo, lote, particao, 'dados/processado/' || folder || '/' || particao AS arquivo FROM {{cells}}
