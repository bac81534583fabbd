SELECT *, coalesce(printf('%.3f GB', bytes_estimados / 1024 ** 3), 'indisponível') AS gb_estimados,
    if(count(*) OVER so_far = count(bytes_estimados) OVER so_far, sum(bytes_estimados) OVER so_far, NULL)::BIGINT
        AS running_bytes
FROM (SELECT tipo, periodo, (dated + undated)::BIGINT AS bytes_estimados FROM {{period_bytes}})
WINDOW so_far AS (PARTITION BY tipo ORDER BY periodo)
