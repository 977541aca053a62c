"""Batch jobs over the landed order tables, one function per report.

Each report has two forms: a ``DataFrame -> DataFrame`` function that holds
the logic, and a ``<report>_from_tables(spark, tables_dir)`` function that
reads the ``<table>.parquet`` folders under ``tables_dir`` and applies it.
Where a report can be stated as SQL, the module also holds that statement as
a ``*_SQL`` constant; the tests run it in DuckDB and compare.
"""
