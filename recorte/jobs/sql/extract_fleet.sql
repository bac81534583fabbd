WITH pieces AS (
    SELECT * FROM {{census}} WHERE tipo <> 'snapshot'
    UNION ALL
    SELECT 'snapshot', e.data::VARCHAR, e.id_municipio, count(*)
    FROM cnpj_estabelecimentos e
    LEFT JOIN cnpj_empresas company ON company.cnpj_basico = e.cnpj_basico AND company.data = e.data
    LEFT JOIN cnpj_simples tax ON tax.cnpj_basico = e.cnpj_basico
    GROUP BY e.data, e.id_municipio
), coverage AS (
    SELECT *, sum(linhas) OVER cohort AS cohort_rows, bool_or(missing <> '') OVER cohort AS cohort_has_gap
    FROM (
        SELECT id_acervo, tipo, lote, periodo, coalesce(sum(linhas), 0)::BIGINT AS linhas,
            coalesce(string_agg(id_municipio, '|' ORDER BY id_municipio) FILTER (linhas IS NULL), '') AS missing
        FROM {{store_members}}
        JOIN {{store_periods}} USING (id_acervo)
        LEFT JOIN pieces USING (tipo, periodo, id_municipio)
        GROUP BY id_acervo, tipo, lote, periodo
    )
    WINDOW cohort AS (PARTITION BY id_acervo, tipo, periodo)
), pending AS MATERIALIZED (
    SELECT id_acervo, tipo, lote, periodo, linhas, if(mode = 'off', '', missing) AS missing,
        if(tipo = 'snapshot', printf('%d %s %09d', turn, periodo, lote), printf('%d %09d %s', turn, lote, periodo))
            AS moment,
        if(tipo = 'snapshot', cohort_rows = 0 OR (mode = 'strict' AND cohort_has_gap),
            mode = 'strict' AND missing <> '') AS fails
    FROM {{store_cells}}
    JOIN coverage USING (id_acervo, tipo, lote, periodo)
    JOIN (SELECT id_acervo, mode FROM {{valid_stores}}) USING (id_acervo)
    JOIN {{datasets}} USING (tipo)
    WHERE overwrite OR NOT stored
), failures AS (
    SELECT id_acervo, min(moment) AS failure
    FROM (
        SELECT id_acervo, moment FROM pending WHERE fails
        UNION ALL
        SELECT id_acervo, turn::VARCHAR
        FROM (FROM {{valid_stores}}, {{datasets}}) ANTI JOIN {{store_periods}} USING (id_acervo, tipo)
    )
    GROUP BY ALL
)
SELECT id_acervo, tipo, lote, periodo,
    CASE WHEN failure IS NULL OR moment < failure THEN 'written' WHEN moment = failure THEN 'failed'
        ELSE 'not_reached' END AS outcome,
    CASE WHEN outcome = 'written' THEN linhas END AS linhas,
    CASE WHEN outcome = 'written' THEN missing END AS municipios_faltantes
FROM pending LEFT JOIN failures USING (id_acervo)
