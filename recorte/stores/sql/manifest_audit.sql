SELECT id_acervo, arquivo,
    CASE
        WHEN actual_sha256 IS NULL THEN 'lost'
        WHEN logged_sha256 IS NULL THEN 'unlogged'
        WHEN logged_sha256 = actual_sha256 THEN 'ok'
        ELSE 'changed'
    END AS status,
    logged_sha256, actual_sha256
FROM (SELECT id_acervo, arquivo, arg_max(sha256, linha) AS logged_sha256 FROM {{entries}} GROUP BY ALL)
FULL JOIN (SELECT id_acervo, arquivo, sha256(conteudo) AS actual_sha256 FROM arquivos) USING (id_acervo, arquivo)
WHERE logged_sha256 IS NOT NULL OR ends_with(arquivo, '.parquet')
