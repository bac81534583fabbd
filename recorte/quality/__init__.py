"""Source data quality checks to run before trusting an extract: gaps, invalid values, duplicates, revisions and inconsistencies."""
