WITH pieces AS (
    SELECT cnpj, unnest([cnae_fiscal_principal] || coalesce(string_split(cnae_fiscal_secundaria, ','), [])) AS piece
    FROM {{latest_registry}}
    WHERE situacao_cadastral = '2' AND cnpj IS NOT NULL
), activities AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS holders
    FROM (SELECT DISTINCT cnpj, regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code FROM pieces)
    WHERE regexp_full_match(code, '[0-9]{7}')
)
SELECT a.code AS activity_a, b.code AS activity_b, count(*) AS establishments,
    count(*) * (SELECT count(DISTINCT cnpj) FROM activities) / (a.holders * b.holders) AS lift
FROM activities a JOIN activities b ON a.cnpj = b.cnpj AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 2
