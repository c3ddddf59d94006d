"""Data sources and storage: paginated HTTP APIs, Parquet datasets and the warehouse."""
