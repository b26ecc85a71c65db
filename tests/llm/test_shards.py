from collections import defaultdict

from pyspark.sql import functions as F

from sparktab.llm.shards import histogram_sort, shard_texts
from tests.llm.samples import TEXTS, docs


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_weights_are_nearly_equal_and_order_is_total(spark):
    rows = [(i, (i * 7919) % 1000, 1 + i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long, w long")
    out = histogram_sort(df, 7, F.col("w"), F.col("k"), F.col("id")).collect()
    assert sorted(r.id for r in out) == list(range(3000))
    check_slots(out, 7)
    sums = defaultdict(int)
    for r in out:
        sums[r.shard] += r.w
    assert max(sums.values()) - min(sums.values()) <= 100
    ordered = sorted(out, key=lambda r: (r.shard, r.slot))
    assert [(r.k, r.id) for r in ordered] == sorted((k, i) for i, k, _ in rows)


def test_a_hot_key_is_split_and_ranges_stay_small(spark):
    df = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(5).alias("k"))
    out = histogram_sort(df, 4, F.lit(1), F.col("k"), F.col("id"), range_weight=100).collect()
    check_slots(out, 4)
    counts = defaultdict(int)
    for r in out:
        counts[r.shard] += 1
    assert set(counts.values()) <= {999, 1000, 1001}


def test_odd_texts(spark):
    df = docs(spark).withColumn("Shard", F.lit("replaced")).withColumn("slot ", F.lit("kept"))
    out = shard_texts(df, 3).collect()
    assert len(out) == len(TEXTS)
    check_slots(out, 3)
    assert shard_texts(docs(spark, []), 3).count() == 0
