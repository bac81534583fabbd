SELECT base, tipo, lote, try_cast(periodo AS INT) AS ano, linhas,
    (SELECT count(*) FROM (DESCRIBE rais_estabelecimentos))::INT AS colunas
FROM {{cells}}
WHERE tipo = 'estabelecimentos' AND linhas > 0
