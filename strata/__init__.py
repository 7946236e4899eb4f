"""strata: load a layered warehouse (raw, ods, mart) with Spark.

Readers cut sources to time windows, transforms stamp and partition batches,
and loads replace a whole table, one time period, or maintain slowly changing
dimensions. Every step is a DataFrame function that runs on the caller's
SparkSession.
"""

from strata.model import Layer, TableRef

__all__ = ["Layer", "TableRef"]
