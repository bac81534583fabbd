SELECT id_acervo, tipo, arquivo, nome_arquivo, octet_length(conteudo) AS tamanho_bytes FROM {{candidates}}
