"""Reading and writing tables: Parquet tables, uploaded CSV lines, generated demo series, forecast files."""
