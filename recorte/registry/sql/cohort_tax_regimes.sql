SELECT * FROM {{owners_tax_regimes}}
