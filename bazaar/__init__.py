"""bazaar: marketplace order, payment and customer analytics on Spark.

The library turns three raw exports (orders, payments, customer rows) and the
raw lines of landed order CSV files into:

* silver tables that keep every row and flag bad ones (``operators.staging``),
* gold marts with a declared grain (``operators.marts``),
* declarative data-contract checks and the refresh job that runs them
  (``operators.checks``, ``plans.contracts``, ``plans.refresh``),
* table-agnostic profiling operators (``operators.profiling``),
* reports, hot-key and duplicate finders, approximate metrics, incremental
  merges, streaming jobs and two small classifiers.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans the whole job and the same code runs on a laptop
or a cluster. Job functions in ``plans`` take ``(spark, folder)`` where
``folder`` holds the raw tables as Parquet.
"""

__all__ = ["schemas"]
