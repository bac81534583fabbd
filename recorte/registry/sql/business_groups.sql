WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT cnpj_basico, 'email' AS kind,
            lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS contact
        FROM {{latest_registry}}
        UNION
        SELECT cnpj_basico, 'phone', regexp_replace(telefone, '[^0-9]', '', 'g') FROM {{latest_registry}}
    )
    WHERE cnpj_basico IS NOT NULL AND contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) BETWEEN 2 AND 10
), ties AS MATERIALIZED (
    SELECT DISTINCT a.cnpj_basico AS one, b.cnpj_basico AS other FROM contacts a JOIN contacts b USING (kind, contact)
), reached AS (
    SELECT cnpj_basico, cnpj_basico AS origin FROM contacts
    UNION
    SELECT other, origin FROM reached JOIN ties ON one = cnpj_basico WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT cnpj_basico, min(origin) AS group_id FROM reached GROUP BY ALL)
