"""Named queries: functions that take ``(spark, data_dir)``, run one job over a dataset and return its result.

Datasets are read-only. A job that writes uses a scratch warehouse, seeded from the dataset with any stored
tables it needs, and its result is read back from that warehouse.

Each ``*_sql`` module holds the DuckDB reference queries for its sibling module. The tests compare their results.
"""
