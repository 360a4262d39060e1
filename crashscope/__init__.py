"""crashscope: explore and route-check fatal pedestrian crash records with Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in column functions, so Catalyst can push filters into the Parquet scan,
prune columns and run the work in whole-stage generated code.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
