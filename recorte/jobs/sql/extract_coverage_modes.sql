WITH cells AS (
    SELECT lote, try_cast(periodo AS INT) AS ano, linhas, municipios_faltantes AS missing
    FROM {{cells}}
    WHERE tipo = 'vinculos'
), strict_run AS (
    SELECT *,
        CASE count(*) FILTER (missing <> '') OVER (ORDER BY lote, ano)
            WHEN 0 THEN 'written'
            WHEN (missing <> '')::INT THEN 'failed'
            ELSE 'not_reached'
        END AS outcome
    FROM cells
)
SELECT 'warning' AS mode, lote, ano, 'written' AS outcome, linhas, missing AS municipios_faltantes FROM cells
UNION ALL
SELECT 'off', lote, ano, 'written', linhas, '' FROM cells
UNION ALL
SELECT 'strict', lote, ano, outcome, if(outcome = 'written', linhas, NULL), if(outcome = 'not_reached', NULL, missing)
FROM strict_run
