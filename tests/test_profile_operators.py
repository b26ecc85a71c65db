"""Profiling, schema checks and header resolution on small tables made up here, with results worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from sparktab.operators import explore, profile
from sparktab.plans import passengers, survival_models
from sparktab.sources import uploads

NAN = float("nan")


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, 1.5, "a", None), (2, NAN, "", [1]), (3, None, "A", []), (4, 1.5, None, [2])]
    return spark.createDataFrame(rows, "id bigint, x double, s string, l array<int>")


def _rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_roles_follow_type_unless_named(table):
    assert _rows(profile.column_roles(table.drop("l"), "x", "id")) == {
        (1, "id", "id"), (2, "x", "target"), (3, "s", "categorical")}
    assert (2, "x", "numeric") in _rows(profile.column_roles(table.drop("l"), "s", "id"))


def test_types_are_counted_by_their_full_name(table):
    assert _rows(profile.dtype_counts(table.withColumn("y", F.lit(0.5)))) == {
        ("bigint", 1), ("double", 2), ("string", 1), ("array<int>", 1)}


def test_schema_check_reports_wrong_unknown_and_absent_columns(table):
    declared = {"id": "float", "x": "integer", "s": "string", "gone": "string"}
    assert _rows(profile.validate_schema(table, declared)) == {
        ("id", "float", "bigint", True), ("x", "integer", "double", False), ("s", "string", "string", True),
        ("l", "unknown", "array<int>", False), ("gone", "string", None, False)}


def test_missing_cells_count_nan_but_no_empty_values(table):
    assert _rows(profile.missing_overall(table)) == {(4, 16, 0.25)}
    assert _rows(profile.missing_overall(table.limit(0))) == {(0, 0, None)}
    assert _rows(profile.missing_matrix(table, ["id"], ["x", "s"])) == {
        (1, 0, 0, 0), (2, 1, 0, 1), (3, 1, 0, 1), (4, 0, 1, 1)}


@pytest.mark.parametrize("lg_k", [None, 16])
def test_distinct_counts_take_empty_text_and_case_as_values(table, lg_k):
    counts = {r[0]: r[1] for r in profile.column_cardinality(table, ["id", "x", "s"], lg_k).collect()}
    assert counts == {"id": pytest.approx(4, rel=0.05), "x": pytest.approx(1, rel=0.05), "s": pytest.approx(3, rel=0.05)}


def test_group_quantiles_stay_within_their_rank_error(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), F.pow("id", F.lit(2)).alias("v"))
    for row in explore.approx_group_quantiles(df, "g", "v", [0.1, 0.5], ["p10", "p50"]).collect():
        for q, value in ((0.1, row["p10"]), (0.5, row["p50"])):
            rank = (math.isqrt(int(value)) - row["g"]) / 2 + 1
            assert row["n"] == 2500 and abs(rank - q * 2500) <= 25


def test_processed_rows_are_checked_against_their_source(spark):
    source = spark.createDataFrame([(1, 0), (2, 1), (3, None), (3, None)], "id int, y int")
    good = spark.createDataFrame([(1, 0, 0.5), (2, 1, 0.1), (3, None, 0.2)], "id int, y int, f double")
    bad = spark.createDataFrame([(1, 1, NAN), (2, 1, None)], "id int, y int, f double")
    check = [profile.validate_processed(rows, source, "id", "y", ["f"]) for rows in (good, bad)]
    names = ["row_count_preserved", "no_missing_features", "target_aligned"]
    assert _rows(check[0]) == {(n, True, 0) for n in names}
    assert _rows(check[1]) == {(n, False, d) for n, d in zip(names, (1, 2, 1))}


def test_headers_resolve_whatever_their_case_and_spacing(spark):
    lines = spark.createDataFrame([(1, 1, ' id ,"NAME",Extra\r'), (1, 2, "1,x,y"), (2, 1, "name")],
                                  "file_id bigint, line_no bigint, line string")
    assert _rows(uploads.header_fields(lines, ["Id", "Name"], ["Id"])) == {
        (1, 1, " id ", "Id", True), (1, 2, "NAME", "Name", True), (1, 3, "Extra", None, True),
        (2, 1, "name", "Name", False)}


def test_feature_names_are_prefixed_by_kind(spark, sf_tiny):
    names = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Sex_male", "Embarked_Q", "Embarked_S"]
    assert _rows(passengers.feature_names(spark, sf_tiny)) == {
        (i, n, ("num__" if i < 5 else "cat__") + n) for i, n in enumerate(names)}


def test_numeric_baseline_measures_every_test_passenger(spark, sf_tiny):
    row = survival_models.numeric_baseline_classifier(spark, sf_tiny).first()
    labelled = passengers.labelled(passengers.clean_manifest(spark, sf_tiny)).count()
    assert row["n_test"] == math.ceil(0.2 * labelled) == row["tp"] + row["fp"] + row["fn"] + row["tn"]
    assert row["accuracy"] == pytest.approx((row["tp"] + row["tn"]) / row["n_test"])


def test_distinct_counts_never_copy_whole_rows(spark):
    rows = [(1, 0.0, "a", [1], None), (1, -0.0, "A", [1], None), (2, NAN, "", None, None), (None, None, None, [], None)]
    df = spark.createDataFrame(rows, "i int, x double, s string, l array<int>, none string")
    counts = profile.column_cardinality(df)
    assert {r[0]: r[1] for r in counts.collect()} == {"i": 2, "x": 1, "s": 3, "l": 2, "none": 0}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # An Expand copies the rows, with all their columns, once for every column.
    assert "Expand" not in plan
