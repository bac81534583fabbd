SELECT * FROM rais_estabelecimentos
