SELECT periodo, lote, linhas, if(periodo::INT = max(periodo::INT) OVER (), 2, 1) AS logged_writes
FROM {{cells}}
WHERE tipo = 'estabelecimentos'
