SELECT * FROM {{store_problems}} WHERE problem IN ('empty_cohort', 'bad_code')
