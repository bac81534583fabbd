SELECT data::VARCHAR AS periodo, data, count(*) AS linhas FROM cnpj_estabelecimentos WHERE data IS NOT NULL GROUP BY ALL
