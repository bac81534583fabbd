"""Column expressions: text cleaning, codes, period labels, file names, sizes and Parquet footers."""
