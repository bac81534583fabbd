SELECT *, ((dense_rank() OVER (ORDER BY id_municipio) - 1) // 500 + 1)::INT AS lote
FROM rais_vinculos
WHERE regexp_full_match(id_municipio, '[0-9]{7}')
QUALIFY ano BETWEEN 2021 AND 2024
