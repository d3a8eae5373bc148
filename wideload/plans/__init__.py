"""Jobs over the project's tables. Each job takes the session and the folder
holding the tables (``<base>/<table>.parquet``) and returns a DataFrame."""
