"""Jobs over an archive folder: each takes (spark, tables_dir) and returns a DataFrame."""
