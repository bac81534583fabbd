-- The hand-kept list, cleaned and in batches of five.
SELECT id_municipio, position::INT AS position, ((position - 1) // 5 + 1)::INT AS lote
FROM (
    SELECT code AS id_municipio, row_number() OVER (ORDER BY min(linha)) AS position
    FROM (
        SELECT linha, regexp_replace(id_municipio, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code
        FROM municipios
    )
    WHERE code <> ''
    GROUP BY code
)
