"""Predefined plans that run each job against a directory of tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it.

If a plan can be expressed in SQL, a ``<PLAN>_SQL`` constant next to it holds the equivalent DuckDB query.
The tests check the plan's result against that query.
"""
