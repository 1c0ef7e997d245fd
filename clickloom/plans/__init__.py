"""The analyses, as functions from DataFrames to a DataFrame, with DuckDB
statements (``*_sql.py``) that state what each one returns."""
