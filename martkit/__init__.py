"""martkit: batch data-mart jobs for a food-delivery CRM, written on Spark DataFrames.

The library covers four families of work:

* nested profile JSON ingest with declared or inferred layouts (``martkit.sources``),
* fitting drifting records onto a fixed table with a JSON overflow column
  (``martkit.operators.conform`` and ``martkit.operators.overflow``),
* versioned Parquet snapshots with history and retention (``martkit.snapshots``),
* a distributed point-in-polygon join matching diners to delivery zones
  (``martkit.operators.spatial`` and ``martkit.plans.reach``).

Every function takes and returns DataFrames; paths, table names, rules and dates are arguments.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
