-- The well-formed manifest lines, typed.
SELECT id_acervo, linha,
    CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast(f[1] AS TIMESTAMPTZ) END AS timestamp_utc,
    f[2] AS base, f[3] AS tipo, try_cast(f[4] AS INT) AS lote, f[5] AS periodo, replace(f[6], '\', '/') AS arquivo,
    try_cast(f[7] AS BIGINT) AS linhas, f[8] AS sha256, f[9] AS municipios_faltantes,
    f[10] AS municipios_faltantes_snapshot
FROM (SELECT *, string_split(texto, ',') AS f FROM manifesto)
WHERE len(f) IN (9, 10)
    AND regexp_full_match(f[4], '[0-9]{1,9}')
    AND regexp_full_match(f[7], '[0-9]{1,9}')
    AND regexp_full_match(f[8], '[0-9a-f]{64}')
