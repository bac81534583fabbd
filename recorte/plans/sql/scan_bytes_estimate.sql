SELECT tipo, count(*) AS periods,
    if(count(dated) = count(*), sum(dated) + max(undated), NULL)::BIGINT AS bytes_estimados
FROM {{period_bytes}}
GROUP BY tipo
