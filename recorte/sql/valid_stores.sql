-- The stores without a problem, with their number of batches.
SELECT id_acervo, mode, coalesce(sobrescrever, false) AS overwrite, lotes
FROM {{store_modes}}
JOIN (SELECT id_acervo, max(lote) AS lotes FROM {{store_members}} GROUP BY ALL) USING (id_acervo)
ANTI JOIN {{store_problems}} USING (id_acervo)
