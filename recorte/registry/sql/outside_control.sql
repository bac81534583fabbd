WITH used AS (
    SELECT * FROM cnpj_estabelecimentos
    WHERE data IS NOT NULL AND cnpj IS NOT NULL AND cnpj_basico IS NOT NULL AND id_municipio IS NOT NULL
), units AS (
    SELECT *, count(*) OVER (PARTITION BY data, id_municipio, seat) AS of_seat
    FROM (SELECT DISTINCT data, id_municipio, cnpj, cnpj_basico FROM used WHERE situacao_cadastral = '2')
    LEFT JOIN (
        SELECT data, cnpj_basico, min(id_municipio) AS seat
            FROM used WHERE identificador_matriz_filial = '1' GROUP BY ALL
    ) USING (data, cnpj_basico)
)
SELECT data, id_municipio, count(*) AS units, count(*) FILTER (seat = id_municipio) AS seat_here,
    count(*) FILTER (seat <> id_municipio) AS seat_elsewhere, count(*) FILTER (seat IS NULL) AS seat_unknown,
    first(seat ORDER BY of_seat DESC, seat) FILTER (seat <> id_municipio) AS main_seat
FROM units
GROUP BY data, id_municipio
