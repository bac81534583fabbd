SELECT id_acervo, (row_number() OVER (PARTITION BY id_acervo ORDER BY turn, nome_arquivo))::INT AS position, arquivo
FROM {{candidates}}
WHERE lote IS NOT NULL
