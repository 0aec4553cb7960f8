"""Table-level jobs: each takes a session and a folder of tables and returns a DataFrame.

Modules here also hold DuckDB SQL that states what a job returns, used by
the tests as an independent check of the Spark plan.
"""
