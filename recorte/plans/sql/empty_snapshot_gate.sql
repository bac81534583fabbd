SELECT id_acervo, periodo FROM {{store_snapshots}} WHERE linhas = 0
