-- The periods of each dataset.
SELECT DISTINCT tipo, periodo FROM {{source_rows}} WHERE periodo IS NOT NULL
