"""Credit-card lending analytics on Spark.

The package turns card, customer, deposit and transaction tables into
default labels and model features, rebalances rare defaulters, selects
features, trains and compares classifiers with Spark MLlib, scores a whole
customer base, estimates income from deposit balances and applies a policy
table to set each account's credit limit.

Layout:

* ``sources``   -- readers and writers (parquet tables, delimited text,
  spreadsheet workbooks, JDBC).
* ``functions`` -- column expressions: id cleaning, banding, seeded draws.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- the incremental transaction-feature job.
"""

__all__ = ["config", "session"]
