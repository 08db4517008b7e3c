"""The listing jobs, by subject.

Each subject has a ``queries`` module whose functions take a session and a folder of Parquet
tables, and a ``duckdb_sql`` module that states the same results in SQL for the tests.
"""
