"""Named jobs: each reads the landed tables under a root folder and returns a DataFrame.

Every job has the signature ``job(spark, root) -> DataFrame``.  Where the
result can be stated exactly in SQL, the module holds that statement as a
constant named ``<JOB>_SQL``, written for DuckDB over the same tables
registered as views under their table names; the tests compare both.
"""
