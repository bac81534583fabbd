-- The bytes of each period's own blocks, and those of the undated tax regimes if it needs them. Null is unknown.
SELECT tipo, periodo,
    (
        SELECT CASE WHEN count(*) = count(tamanho_bytes) THEN coalesce(sum(tamanho_bytes), 0) END
        FROM fonte_blocos b
        WHERE b.periodo = p.periodo AND b.tabela IN (d.tabela, if(d.tipo = 'snapshot', 'cnpj_empresas', d.tabela))
    ) AS dated,
    if(tipo <> 'snapshot', 0, (
        SELECT CASE WHEN count(*) = count(tamanho_bytes) THEN coalesce(sum(tamanho_bytes), 0) END
        FROM fonte_blocos
        WHERE tabela = 'cnpj_simples'
    )) AS undated
FROM {{periods}} p JOIN {{datasets}} d USING (tipo)
