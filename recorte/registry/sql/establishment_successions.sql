WITH RECURSIVE lives AS (
    SELECT cnpj,
        min(data_inicio_atividade) AS opening,
        min(data_situacao_cadastral) FILTER (situacao_cadastral = '8') AS closing,
        min(cnpj_basico) AS company,
        min(cep) FILTER (regexp_full_match(cep, '[0-9]{8}')) AS postcode,
        min(cnae_fiscal_principal) FILTER (regexp_full_match(cnae_fiscal_principal, '[0-9]{7}')) AS activity
    FROM {{latest_registry}}
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj
    HAVING company || postcode || activity IS NOT NULL
        AND opening > DATE '1900-01-01' AND coalesce(closing, opening) >= opening
), linked AS (
    SELECT new.cnpj, new.opening, old.cnpj AS predecessor, (new.opening - old.closing)::INT AS gap_days
    FROM lives AS new
    LEFT JOIN lives AS old
        ON old.postcode = new.postcode AND old.activity = new.activity AND old.company <> new.company
        AND old.opening < new.opening AND new.opening - old.closing BETWEEN 0 AND 365
    QUALIFY row_number() OVER (PARTITION BY new.cnpj ORDER BY old.closing DESC, old.cnpj) = 1
), chains AS (
    SELECT *, cnpj AS origin, opening AS business_since FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.*, origin, business_since FROM linked JOIN chains ON linked.predecessor = chains.cnpj
)
SELECT * FROM chains
