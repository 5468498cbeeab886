"""Jobs over whole tables: each function takes DataFrames (or a table folder) and returns a DataFrame."""
