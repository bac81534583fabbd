SELECT id_acervo, count(*) AS files, sum(size)::BIGINT AS total_bytes,
    count(*) FILTER (is_temporary) AS temp_files, sum(if(is_temporary, size, 0))::BIGINT AS temp_bytes,
    count(*) FILTER (is_spare) AS redundant_files, sum(if(is_spare, size, 0))::BIGINT AS redundant_bytes,
    max(modificado_em) AS last_modified
FROM (
    SELECT *, octet_length(conteudo) AS size, ends_with(arquivo, '.tmp') AS is_temporary,
        row_number() OVER (PARTITION BY id_acervo, conteudo) > 1 AS is_spare
    FROM arquivos
)
GROUP BY id_acervo
