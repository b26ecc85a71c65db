"""The rent study's tuned forest; the homes are made up here."""

from pyspark.sql import functions as F

from sparktab.operators.clean import RENT_FEATURES
from sparktab.plans import rent_models


def test_tuned_forest_ignores_homes_outside_train(spark):
    homes = spark.range(600).select(
        F.col("id").alias("listing_id"), F.when(F.col("id") % 10 < 8, "train").otherwise("test").alias("split"),
        *[((F.col("id") * (i + 3)) % 17).cast("double").alias(c) for i, c in enumerate(RENT_FEATURES)],
        (F.col("id") % 17 / 4).alias("log_rent"))
    other = homes.withColumn("log_rent", F.when(F.col("split") == "train", F.col("log_rent")).otherwise(99.0))
    points = [{"n_trees": 3, "max_depth": 4, "min_split": 2}]
    forests = [rent_models.train_forest_search(h, points).best_model.stages[-1] for h in (homes, other)]
    trees = [f.toDebugString.split("\n", 1)[1] for f in forests]
    assert trees[0] == trees[1] and "Predict" in trees[0]
