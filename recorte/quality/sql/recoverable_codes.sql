WITH proper AS (
    SELECT DISTINCT id_municipio AS code FROM {{places}} WHERE regexp_full_match(id_municipio, '[0-9]{7}')
), malformed AS (
    SELECT tipo, id_municipio, count(*) AS linhas,
        regexp_replace(id_municipio, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS form
    FROM {{places}}
    WHERE NOT regexp_full_match(id_municipio, '[0-9]{7}')
    GROUP BY tipo, id_municipio
), fits AS (
    SELECT tipo, id_municipio, code,
        CASE nullif(form, '')
            WHEN code THEN 'padded'
            WHEN left(code, 6) THEN 'cut_short'
            WHEN ltrim(code, '0') THEN 'lost_zeros'
        END AS damage
    FROM malformed, proper
    WHERE damage IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tipo, id_municipio) = 1
)
SELECT tipo, id_municipio, linhas, damage, code AS proper_code FROM malformed LEFT JOIN fits USING (tipo, id_municipio)
