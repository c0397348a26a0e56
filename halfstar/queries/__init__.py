"""Built-in analyses. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables described in `sources.tables`. Where an analysis can be expressed in
SQL, the `<NAME>_SQL` constant next to the function holds the DuckDB reference query, and the tests
compare the two results.
"""
