WITH active AS (
    SELECT DISTINCT data, cnpj, id_municipio
    FROM cnpj_estabelecimentos
    WHERE situacao_cadastral = '2' AND cnpj IS NOT NULL AND id_municipio IS NOT NULL
), steps AS (
    SELECT data, lag(data) OVER (ORDER BY data) AS previous_data
    FROM (SELECT DISTINCT data FROM cnpj_estabelecimentos WHERE data IS NOT NULL)
    QUALIFY previous_data IS NOT NULL
), sides AS (
    SELECT s.*, a.cnpj, a.id_municipio, a.data = s.data AS is_now,
        if(a.data = s.data, previous_data, s.data) AS other_date
    FROM steps s JOIN active a ON a.data IN (s.data, s.previous_data)
), compared AS (
    SELECT *,
        EXISTS (FROM active a WHERE a.data = other_date AND a.cnpj = s.cnpj) AS anywhere,
        EXISTS (FROM active a WHERE a.data = other_date AND a.cnpj = s.cnpj AND a.id_municipio = s.id_municipio) AS here
    FROM sides s
)
SELECT data, previous_data, id_municipio,
    count(*) FILTER (NOT is_now) AS active_before,
    count(*) FILTER (is_now AND NOT anywhere) AS entered,
    count(*) FILTER (is_now AND anywhere AND NOT here) AS moved_in,
    count(*) FILTER (NOT is_now AND NOT anywhere) AS exited,
    count(*) FILTER (NOT is_now AND anywhere AND NOT here) AS moved_out,
    count(*) FILTER (is_now) AS active_after
FROM compared
GROUP BY ALL
