-- Every store with its coverage mode.
SELECT *,
    coalesce(lower(regexp_replace(validacao_municipios, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), 'warning')
        AS mode
FROM acervos
