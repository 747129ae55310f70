"""Named queries over a folder of clickstream tables.

Each query takes ``(spark, base_dir, **parameters)``, reads the tables it needs
from ``base_dir`` and returns a lazy DataFrame. Reference SQL for DuckDB,
over the same tables registered as views under their names, sits beside the
queries whose result it can state, and the tests compare the two.
"""
