SELECT id_acervo, tipo, count(DISTINCT (lote, periodo)) AS cells, coalesce(sum(linhas), 0)::BIGINT AS linhas,
    count(*) FILTER (missing) AS missing_pairs, count(DISTINCT (lote, periodo)) FILTER (missing) AS incomplete_cells,
    CASE
        WHEN mode = 'off' THEN 'unchecked'
        WHEN NOT bool_or(missing) THEN 'pass'
        WHEN mode = 'strict' THEN 'fail'
        ELSE 'warn'
    END AS outcome
FROM (
    SELECT *, linhas IS NULL AND mode <> 'off' AS missing
    FROM {{valid_stores}}
    JOIN {{store_members}} USING (id_acervo)
    JOIN {{store_periods}} USING (id_acervo)
    LEFT JOIN {{census}} USING (tipo, periodo, id_municipio)
)
GROUP BY id_acervo, tipo, mode
