-- The cells that each valid store should hold, and whether it has their file.
SELECT cell.*, file.arquivo IS NOT NULL AS stored
FROM (
    SELECT id_acervo, tipo, lote::INT AS lote, periodo, overwrite,
        printf('dados/processado/%s/%s_lote%02d_%s.parquet', folder, prefix, lote,
            if(tipo = 'movimentacao', replace(periodo, '-', '_'), periodo)) AS arquivo
    FROM (SELECT *, unnest(generate_series(1, lotes)) AS lote FROM {{valid_stores}})
    JOIN {{store_periods}} USING (id_acervo)
    JOIN {{datasets}} USING (tipo)
) cell
LEFT JOIN arquivos file ON file.id_acervo = cell.id_acervo AND file.arquivo = cell.arquivo
