SELECT * FROM {{store_members}}
