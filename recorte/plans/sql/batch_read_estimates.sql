WITH zones AS MATERIALIZED (
    SELECT tipo, periodo, block, linhas, min_key, max_key FROM {{mirror_blocks}} JOIN {{datasets}} USING (tabela)
), asked AS MATERIALIZED (
    SELECT id_acervo, tipo, if(tipo = 'snapshot', 0, lote) AS lote, periodo, id_municipio
    FROM {{store_members}} JOIN {{store_periods}} USING (id_acervo) SEMI JOIN {{valid_stores}} USING (id_acervo)
), touched AS (
    SELECT id_acervo, tipo, lote, periodo, count(*) AS blocks, sum(linhas) AS linhas
    FROM (
        SELECT DISTINCT id_acervo, tipo, lote, periodo, block, linhas
        FROM asked JOIN zones USING (tipo, periodo)
        WHERE id_municipio BETWEEN min_key AND max_key
    )
    GROUP BY ALL
), periods AS (
    SELECT tipo, periodo, period_rows,
        (
            SELECT CASE WHEN count(*) = count(tamanho_bytes) THEN coalesce(sum(tamanho_bytes), 0) END
            FROM fonte_blocos b
            WHERE b.tabela = d.tabela AND b.periodo = p.periodo
        ) AS own_bytes,
        if(tipo <> 'snapshot', 0, (
            SELECT CASE WHEN count(*) = count(tamanho_bytes) THEN coalesce(sum(tamanho_bytes), 0) END
            FROM fonte_blocos b
            WHERE b.tabela = 'cnpj_simples' OR (b.tabela = 'cnpj_empresas' AND b.periodo = p.periodo)
        )) AS lookup_bytes
    FROM (SELECT tipo, periodo, sum(linhas) AS period_rows FROM zones GROUP BY ALL) p JOIN {{datasets}} d USING (tipo)
), reads AS (
    SELECT id_acervo, tipo, lote, coalesce(blocks, 0) AS blocks, coalesce(linhas, 0) AS linhas,
        own_bytes * coalesce(linhas, 0) // period_rows + lookup_bytes AS bytes
    FROM (SELECT DISTINCT id_acervo, tipo, lote, periodo FROM asked)
    JOIN periods USING (tipo, periodo)
    LEFT JOIN touched USING (id_acervo, tipo, lote, periodo)
)
SELECT id_acervo, tipo, nullif(lote, 0)::INT AS lote, count(*) AS consultas, sum(blocks)::BIGINT AS blocks,
    sum(linhas)::BIGINT AS linhas, CASE WHEN count(bytes) = count(*) THEN sum(bytes)::BIGINT END AS bytes_estimados
FROM reads
GROUP BY ALL
