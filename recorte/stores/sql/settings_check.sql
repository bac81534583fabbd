SELECT * FROM {{store_problems}}
