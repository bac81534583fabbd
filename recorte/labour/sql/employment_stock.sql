WITH jobs AS (
    SELECT *, if(isfinite(valor_remuneracao_media)
        AND valor_remuneracao_media > 0, valor_remuneracao_media, NULL) AS pay
    FROM rais_vinculos
    WHERE vinculo_ativo_3112 = 1 AND ano IS NOT NULL
), areas AS (
    SELECT level, area, ano, count(*) AS jobs, sum(pay) AS payroll, avg(pay) AS mean_pay
    FROM (
        SELECT 'municipality' AS level, id_municipio AS area, ano, pay FROM jobs
        UNION ALL SELECT 'state', sigla_uf, ano, pay FROM jobs
        UNION ALL SELECT 'country', '', ano, pay FROM jobs
    )
    WHERE area IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, CASE WHEN a.ano - 1 IN (SELECT ano FROM jobs) THEN a.jobs - coalesce(b.jobs, 0) END AS jobs_change
FROM areas a LEFT JOIN areas b ON b.level = a.level AND b.area = a.area AND b.ano = a.ano - 1
