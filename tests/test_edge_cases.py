"""Edge cases of the operators on small tables built here (all values are made up for the tests)."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from sparktab.functions import scalar
from sparktab.operators import clean, evaluate, explore, histograms, preprocess, profile
from sparktab.operators.ranking import exact_rank


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    m = profile.missing_counts(df).first()
    assert m["missing_count"] == 2
    assert profile.describe_numeric(df, ["x"]).first()["mean"] == 1.0


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "a")], "k int, v string")
    dc = profile.duplicate_count(df, {"all": ["k", "v"]}).first()
    assert dc["duplicate_rows"] == 2
    rows = profile.duplicate_rows(df, ["k", "v"], k=10).collect()
    assert [r["position"] for r in rows] == [1, 2, 3] and all(r["k"] == 1 for r in rows)


def test_quartiles_and_fences_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    d = profile.describe_numeric(df, ["x"]).first()
    assert (d["p25"], d["p50"], d["p75"]) == (1.75, 2.5, 4.75)
    s = explore.iqr_outlier_summary(df, ["x"]).first()
    assert s["upper"] == pytest.approx(9.25) and s["n_outliers"] == 1 and s["outlier_max"] == 10.0


def test_too_few_values_give_no_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = explore.iqr_outlier_summary(df, ["x"]).first()
    assert s["q1"] is None and s["n_outliers"] == 0


def test_histogram_top_edge_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    h = histograms.histogram(df, ["x"], bins=2).orderBy("bin").collect()
    assert [r["n"] for r in h] == [1, 2]


def test_histogram_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = histograms.histogram(df, ["x"], bins=2).orderBy("bin").collect()
    assert h[0]["bin_low"] == 2.5 and h[-1]["bin_high"] == 3.5 and sum(r["n"] for r in h) == 2


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, c double")
    r = {(x["column_a"], x["column_b"]): x for x in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")]["r"] == pytest.approx(1.0) and r[("a", "b")]["n_pairs"] == 3
    assert r[("a", "c")]["r"] is None and r[("c", "c")]["r"] is None and r[("a", "a")]["r"] == 1.0


@pytest.mark.parametrize("name,title,group", [
    ("A, Mlle. B", "Mlle", "Miss"), ("A, Dr. B", "Dr", "Rare"), ("A, the Countess. B", "the Countess", "the Countess"),
    ("Nameless", "Unknown", "Unknown"), (None, "Unknown", "Unknown"), ("A,  Ms . B", "Ms", "Miss")])
def test_titles(spark, name, title, group):
    df = spark.createDataFrame([(name,)], "Name string")
    row = df.select(scalar.extract_title("Name").alias("t")).select("t", scalar.group_titles("t").alias("g")).first()
    assert (row["t"], row["g"]) == (title, group)


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "s string")
    model = preprocess.ModeImputer(inputCols=["s"]).fit(df)
    assert model.transform(df).filter(F.col("s").isNull()).count() == 0
    assert model._stats()["s"] == "a"


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (10.0, 7.0)], "x double, c double")
    model = preprocess.PopulationScaler(inputCols=["x", "c"]).fit(df)
    st = model._stats()
    assert st["x"]["mean"] == 4.0 and st["x"]["std"] == pytest.approx(3.535534, abs=1e-6)
    assert {r["c"] for r in model.transform(df).collect()} == {0.0}


def test_one_hot_unseen_all_zero_and_drop_first(spark):
    fit = spark.createDataFrame([("a",), ("b",), ("c",)], "s string")
    apply = spark.createDataFrame([("a",), ("z",)], "s string")
    full = preprocess.OneHotIndicators(inputCols=["s"]).fit(fit).transform(apply).collect()
    assert [tuple(r) for r in full] == [(1.0, 0.0, 0.0), (0.0, 0.0, 0.0)]
    dropped = preprocess.OneHotIndicators(inputCols=["s"], dropFirst=True).fit(fit).transform(apply).collect()
    assert [tuple(r) for r in dropped] == [(0.0, 0.0), (0.0, 0.0)]


def test_ordinal_unseen_is_minus_one(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "s string")
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "s string")
    got = [r["s"] for r in preprocess.OrdinalCodes(inputCols=["s"]).fit(fit).transform(apply).collect()]
    assert got == [0.0, 1.0, -1.0]


def test_no_predicted_positives_give_zero_scores(spark):
    rows = spark.createDataFrame([(1, 0), (0, 0)], "actual bigint, predicted bigint")
    m = evaluate.classification_metrics(rows, []).first()
    assert m["accuracy"] == 0.5 and m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0


def test_known_confusion_counts_give_recorded_scores(spark):
    cells = [(0, 0)] * 92 + [(0, 1)] * 18 + [(1, 0)] * 19 + [(1, 1)] * 50
    m = evaluate.classification_metrics(spark.createDataFrame(cells, "actual bigint, predicted bigint"), []).first()
    assert m["accuracy"] == pytest.approx(142 / 179) and m["f1"] == pytest.approx(100 / 137)


def test_constant_target_r2(spark):
    perfect = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "actual double, predicted double")
    assert evaluate.regression_metrics(perfect, []).first()["r2"] == 1.0
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "actual double, predicted double")
    assert evaluate.regression_metrics(off, []).first()["r2"] == 0.0


def test_normal_quantile_matches_python(spark):
    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.99999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r["z"] for r in df.select(scalar.normal_quantile("p").alias("z")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_exact_rank_matches_sort(spark):
    rows = [(i, (i * 7919) % 1000 / 10.0, i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, v double, g int").repartition(7)
    ranked = exact_rank(df, ["v", "id"], ["g"], rank_col="r", rows_per_bucket=100).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r[2], []).append((r[1], r[0]))
    expected = {}
    for g, items in by_group.items():
        for i, (_, ident) in enumerate(sorted(items)):
            expected[ident] = i + 1
    assert {r["id"]: r["r"] for r in ranked} == expected


def test_leakage_feature_is_rejected(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "listing_id bigint, rentEstimate_lowerPrice double, "
                                                "rentEstimate_currentPrice double")
    with pytest.raises(clean.LeakageError):
        clean.select_features(df, ["rentEstimate_lowerPrice"], "rentEstimate_currentPrice",
                              leakage=clean.LISTING_LEAKAGE)


def test_manifest_clean_rules(spark):
    rows = [(1, 1, 1, "  Doe,   Mr.  John ", " M ", 199.0, 0, 0, "T", -1.0, None, " s "),
            (1, 1, 1, "  Doe,   Mr.  John ", " M ", 199.0, 0, 0, "T", -1.0, None, " s "),
            (2, None, 3, "Roe, Mrs. Jane", "x", float("nan"), 1, 0, "T", float("nan"), "C1", "Z")]
    df = spark.createDataFrame(rows, "PassengerId bigint, Survived bigint, Pclass bigint, Name string, Sex string, "
                                     "Age double, SibSp bigint, Parch bigint, Ticket string, Fare double, "
                                     "Cabin string, Embarked string")
    got = {r["PassengerId"]: r for r in clean.manifest_clean(df).collect()}
    assert len(got) == 2
    a, b = got[1], got[2]
    assert (a["Name"], a["Sex"], a["Age"], a["Fare"], a["Embarked"], a["age_invalid"]) == \
        ("Doe, Mr. John", "male", None, None, "S", True)
    assert (b["Sex"], b["Age"], b["Fare"], b["Embarked"], b["age_invalid"]) == (None, None, None, None, False)


def test_column_names_with_dots(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`a.b` double, c double")
    out = profile.missing_counts(df).collect()
    assert {r["column_name"] for r in out} == {"a.b", "c"}
    assert math.isclose(profile.describe_numeric(df, ["a.b"]).first()["mean"], 1.0)


def test_differences_are_null_without_a_baseline(spark):
    from sparktab.operators.evaluate import deltas
    metrics = spark.createDataFrame([(1, 0.5), (2, 0.7)], "run_id long, f1 double")
    rows = deltas(metrics, metrics.where("false"), ["f1"]).collect()
    assert [(r.run_id, r.f1_delta) for r in rows] == [(1, None), (2, None)]


def test_sketches_count_empty_strings(spark):
    from sparktab.operators.profile import column_cardinality
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "v string")
    assert round(column_cardinality(df, approx_lg_k=12).first().n_distinct_est) == 3


def test_latest_snapshots_need_one_shuffle(spark, sf_small):
    from sparktab.plans.listings import rent_model_frame
    plan = rent_model_frame(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_training_layout_ignores_other_rows(spark):
    from sparktab.operators.models import spread_for_training
    rows = spark.range(500).selectExpr("id", "id % 2 = 0 AS train")
    place = lambda df: [r[:] for r in df.where("train").selectExpr("id", "spark_partition_id()").collect()]
    few = rows.where("train OR id < 100").repartition(3)
    assert place(spread_for_training(rows, "id")) == place(spread_for_training(few, "id"))
