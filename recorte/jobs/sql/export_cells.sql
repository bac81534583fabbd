SELECT 'dados/processado/' || folder || '/' || particao AS arquivo, linhas
FROM {{cells}}
WHERE linhas > 0
