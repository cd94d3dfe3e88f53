"""Built-in queries over a folder of raw tables (see `tidymill.tables`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files also accept an `output` folder,
which defaults to a scratch folder. The `_SQL` constant next to a query holds the equivalent DuckDB SQL; the tests
compare the two results.
"""
