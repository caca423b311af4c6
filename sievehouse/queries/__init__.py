"""Predefined queries that take ``(spark, data_dir)`` and run a plan or job on the tables in a data directory.

Job output is written to scratch space; call the job directly to choose the location. Most modules have a
companion ``*_sql`` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
