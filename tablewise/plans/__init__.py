"""End-to-end jobs per domain; each query takes (spark, data_dir) and returns a DataFrame."""
