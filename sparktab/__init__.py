"""sparktab: distributed tabular analytics on Spark.

From raw tables to evaluated models: profiling and data-quality checks,
exploratory statistics, feature engineering, preprocessing fitted on training
rows only, reproducible exact-size splits, classification and regression
with cross-validated tuning, and error diagnostics, all as DataFrame
operations and ``pyspark.ml`` stages.
"""

__version__ = "0.1.0"
