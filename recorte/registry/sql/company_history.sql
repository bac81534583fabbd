WITH appearances AS (
    SELECT *, row(capital_social, porte, natureza_juridica, razao_social) AS tracked
    FROM cnpj_empresas
    WHERE cnpj_basico IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_basico, data
        ORDER BY capital_social DESC NULLS LAST, porte DESC NULLS LAST, natureza_juridica DESC NULLS LAST,
            razao_social DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM appearances
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cnpj_basico ORDER BY data)
)
SELECT cnpj_basico, (row_number() OVER timeline)::INT AS version, data AS valid_from,
    lead(data) OVER timeline AS valid_to, capital_social, porte, natureza_juridica, razao_social
FROM starts
WINDOW timeline AS (PARTITION BY cnpj_basico ORDER BY data)
