"""Named queries over a directory of input tables, grouped by topic.

Every query is a function ``(spark, data_dir, **settings)`` that returns a DataFrame, where the
settings are passed to ``Study``. Queries expressible in SQL have a reference ``.sql`` file of the
same name in their package; the tests run that file in DuckDB and compare the results.
"""
