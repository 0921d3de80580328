"""paysight: customer risk features and transaction profiling on Apache Spark.

Every operator takes and returns Spark DataFrames and is built from Spark SQL
functions and MLlib, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
