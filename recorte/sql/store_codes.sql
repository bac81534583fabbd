-- The cleaned list of every store.
SELECT id_acervo, code AS id_municipio,
    (row_number() OVER (PARTITION BY id_acervo ORDER BY min(place)))::INT AS position
FROM (
    SELECT id_acervo, place, regexp_replace(entry, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code
    FROM (
        SELECT id_acervo, unnest(lista_municipios) AS entry, generate_subscripts(lista_municipios, 1) AS place
        FROM acervos
    )
)
WHERE code <> ''
GROUP BY id_acervo, code
