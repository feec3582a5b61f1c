"""Relate weekly dengue case counts to monthly weather per city, on Spark.

The package ingests the raw case and climate feeds, rolls weeks up to months,
joins them into a monthly panel, loads a star-schema warehouse, produces
comparison reports and trains a small regression network on executors.

Sub-packages:

* ``sources``   - readers and writers (feed tables, CSV files, JDBC).
* ``functions`` - column expressions used throughout (path tagging, decimal
  commas, strict dates, header cleaning, formatting).
* ``operators`` - reusable DataFrame operators (latest row per key, dense
  surrogate keys, scaling, strict pivots, hashed splits, the network).
* ``plans``     - the jobs' DataFrame plans, one module per stage.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one ``(spark, tables_dir)`` entry point per job.
"""

__all__ = ["jobs"]
