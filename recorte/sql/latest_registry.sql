-- The establishment rows of the latest snapshot.
SELECT * FROM cnpj_estabelecimentos WHERE data = (SELECT max(data) FROM cnpj_estabelecimentos)
