-- The cohort's cells of all datasets and periods, as a manifest logs them.
SELECT
    base, tipo, lote, periodo, folder,
    printf('%s_lote%02d_%s.parquet', prefix, lote, if(tipo = 'movimentacao', replace(periodo, '-', '_'), periodo))
        AS particao,
    linhas,
    array_to_string(list_sort(missing), '|') AS municipios_faltantes,
    CASE WHEN tipo = 'snapshot' THEN
        array_to_string(list_sort(flatten(list(missing) OVER (PARTITION BY tipo, periodo))), '|')
    END AS municipios_faltantes_snapshot
FROM (
    SELECT tipo, lote, periodo, sum(linhas)::BIGINT AS linhas,
        coalesce(list(id_municipio) FILTER (linhas = 0), []) AS missing
    FROM {{member_rows}}
    GROUP BY ALL
)
JOIN {{datasets}} USING (tipo)
