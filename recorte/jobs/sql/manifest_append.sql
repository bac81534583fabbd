SELECT * EXCLUDE (folder) FROM {{cells}} WHERE tipo = 'snapshot'
