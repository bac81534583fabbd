SELECT printf('%04d-%02d', ano, mes) AS periodo, ano, mes, count(*) AS linhas
FROM caged_movimentacao
WHERE ano IS NOT NULL AND mes IS NOT NULL
GROUP BY ALL
