"""Jobs over the accident tables; each takes (spark, tables_dir, ...) and returns a DataFrame."""
