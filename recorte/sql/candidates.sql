-- The .parquet files directly in a dataset's folder. The batch is null for a misnamed one.
SELECT *,
    CASE WHEN regexp_full_match(nome_arquivo, CASE base
        WHEN 'RAIS' THEN 'rais_(vinculos|estabelecimentos)_lote[0-9]{2}_[0-9]{4}\.parquet'
        WHEN 'Novo CAGED' THEN 'novo_caged_lote[0-9]{2}_[0-9]{4}_[0-9]{2}\.parquet'
        ELSE 'cnpj_lote[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet'
    END) THEN regexp_extract(nome_arquivo, 'lote([0-9]{2})', 1)::INT END AS lote
FROM (SELECT *, split_part(arquivo, '/', -1) AS nome_arquivo FROM arquivos)
JOIN {{datasets}} ON arquivo = 'dados/processado/' || folder || '/' || nome_arquivo
WHERE ends_with(arquivo, '.parquet')
