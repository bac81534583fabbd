SELECT data, id_municipio, regime, count(*) AS companies
FROM (
    SELECT data, id_municipio, cnpj_basico,
        CASE
            WHEN bool_or(data_opcao_mei <= data AND coalesce(data_exclusao_mei > data, true)) THEN 'mei'
            WHEN bool_or(data_opcao_simples <= data AND coalesce(data_exclusao_simples > data, true)) THEN 'simples'
            ELSE 'general'
        END AS regime
    FROM cnpj_estabelecimentos LEFT JOIN cnpj_simples USING (cnpj_basico)
    WHERE situacao_cadastral = '2' AND data IS NOT NULL AND id_municipio IS NOT NULL AND cnpj_basico IS NOT NULL
    GROUP BY data, id_municipio, cnpj_basico
)
GROUP BY ALL
