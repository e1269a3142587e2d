"""Query plans: each function takes a session and the folder holding the raw
tables (``<root>/<table>.parquet``) and returns a DataFrame."""
