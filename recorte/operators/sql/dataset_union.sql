SELECT * FROM {{census}}
