SELECT * FROM {{entries}}
