-- The periods within each store's bounds.
SELECT id_acervo, tipo, periodo
FROM acervos, {{periods}}
WHERE CASE tipo
    WHEN 'movimentacao' THEN
        periodo BETWEEN coalesce(competencia_inicial, '') AND coalesce(nullif(competencia_final, ''), periodo)
    WHEN 'snapshot' THEN
        periodo BETWEEN coalesce(snapshot_inicial, '') AND coalesce(nullif(snapshot_final, ''), periodo)
    ELSE coalesce(try_cast(periodo AS INT) >= ano_inicial, true)
        AND coalesce(try_cast(periodo AS INT) <= ano_final, true)
END
