SELECT * FROM {{owning_companies}}
