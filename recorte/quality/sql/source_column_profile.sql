WITH cells AS (
    FROM (SELECT 'vinculos' AS tipo, ano::VARCHAR AS periodo, COLUMNS(* EXCLUDE (ano))::VARCHAR FROM rais_vinculos)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (tipo, periodo))))
    UNION ALL
    FROM (
        SELECT 'estabelecimentos' AS tipo, ano::VARCHAR AS periodo, COLUMNS(* EXCLUDE (ano))::VARCHAR
        FROM rais_estabelecimentos
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (tipo, periodo))))
    UNION ALL
    FROM (
        SELECT 'movimentacao' AS tipo, printf('%04d-%02d', ano, mes) AS periodo, COLUMNS(* EXCLUDE (ano, mes))::VARCHAR
        FROM caged_movimentacao
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (tipo, periodo))))
    UNION ALL
    FROM (SELECT 'snapshot' AS tipo, data::VARCHAR AS periodo, COLUMNS(* EXCLUDE (data))::VARCHAR
        FROM cnpj_estabelecimentos)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (tipo, periodo))))
)
SELECT tipo, periodo, column_name, count(*) AS linhas, count(*) - count(value) AS nulls,
    count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS blanks, count(DISTINCT value) AS distinct_values
FROM cells
WHERE periodo IS NOT NULL
GROUP BY ALL
