SELECT ano, id_municipio, division, jobs, (jobs / local_jobs) / (division_jobs / all_jobs) AS quotient,
    jobs * all_jobs > division_jobs * local_jobs AS specialised
FROM (
    SELECT *, sum(jobs) OVER (PARTITION BY ano, id_municipio) AS local_jobs,
        sum(jobs) OVER (PARTITION BY ano, division) AS division_jobs, sum(jobs) OVER (PARTITION BY ano) AS all_jobs
    FROM {{division_jobs}}
)
