SELECT id_acervo, arquivo AS arquivo_fora_padrao FROM {{candidates}} WHERE lote IS NULL
