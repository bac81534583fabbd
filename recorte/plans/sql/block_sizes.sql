SELECT *, coalesce(printf('%.3f GB', tamanho_bytes / 1024 ** 3), 'indisponível') AS gb_estimados FROM fonte_blocos
