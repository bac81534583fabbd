"""Jobs that populate and validate a store: extract, validate and index."""
