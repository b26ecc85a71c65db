"""Report jobs hold the figures of their parts, and CSV columns get the types that their values fit."""

import math

import numpy as np
import pytest

from sparktab.plans import listings, passengers
from tests.compare import duck


def table(data_dir, sql):
    result = duck(data_dir, sql)
    return [dict(zip(result.columns, row)) for row in result.rows]


def missing(value):
    return value is None or isinstance(value, float) and math.isnan(value)


def repeats(rows):
    return len(rows) - len({tuple("missing" if missing(v) else v for v in r) for r in rows})


def outliers(values, total):
    """Fences and outliers of the values; ``total`` is what the share refers to."""
    q1, q3 = np.quantile(values, [.25, .75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    n = int(((values < low) | (values > high)).sum())
    return {"q1": q1, "q3": q3, "lower": low, "upper": high, "n_outliers": n, "pct_outliers": 100 * n / total}


def check(found, expected):
    found = {tuple(r)[:-1]: r.value for r in found}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == pytest.approx(value, rel=1e-9, abs=1e-9), key


def test_preprocessing_report(spark, sf_tiny):
    raw = duck(sf_tiny, "SELECT * FROM manifest").rows
    processed = duck(sf_tiny, passengers.PROCESSED_FEATURES_SQL)
    target, key = processed.columns.index("Survived"), processed.columns.index("PassengerId")
    features = [tuple(round(v, 9) for i, v in enumerate(r) if i not in (target, key)) for r in processed.rows]
    known = [r[target] for r in processed.rows if r[target] is not None]
    check(passengers.preprocessing_report(spark, sf_tiny).collect(), {(k,): v for k, v in {
        "rows_raw": len(raw), "columns_raw": 12, "missing_cells_raw": sum(missing(v) for r in raw for v in r),
        "duplicate_rows_raw": repeats(raw), "rows_processed": len(features), "columns_processed": 8,
        "missing_cells_processed": 0, "duplicate_rows_processed": repeats(features),
        "duplicate_rows_processed_with_target": repeats([(*f, r[target]) for f, r in zip(features, processed.rows)]),
        "positive_rate": sum(known) / len(known)}.items()})


def test_eda_summary(spark, sf_tiny):
    expected = {}
    for r in table(sf_tiny, passengers.CLASS_BALANCE_SQL):
        expected |= {("class_balance", str(r["Survived"]), m): r[m] for m in ("n", "share")}
        expected |= {("class_balance", "all", "ratio_neg_pos"): r["ratio_neg_pos"], ("class_balance", "all", "imbalanced"): int(r["imbalanced"])}
    for r in table(sf_tiny, passengers.TARGET_RATE_BY_SQL):
        item = ",".join(f"{c}={r[c]}" for c in ("Pclass", "Sex") if r[c] is not None)
        expected |= {("rate", item, m): r[m] for m in ("n", "survival_rate")}
    for r in table(sf_tiny, passengers.EXTREME_GROUPS_SQL):
        expected["extreme", f"{r['which']}|Pclass={r['Pclass']},Sex={r['Sex']}", "survival_rate"] = r["survival_rate"]
    for r in table(sf_tiny, passengers.MISSING_REPORT_SQL):
        if r["missing_count"]:
            expected |= {("missing", r["column_name"], m): r[m] for m in ("missing_count", "missing_pct")}
    clean = table(sf_tiny, passengers.MANIFEST_CLEAN_SQL)
    for c in ("Age", "Fare"):
        values = np.array([r[c] for r in clean if not missing(r[c])])
        expected |= {("outliers", c, m): v for m, v in outliers(values, len(values)).items()}
    check(passengers.eda_summary(spark, sf_tiny).collect(), expected)


def test_data_quality_summary(spark, sf_tiny):
    frame = duck(sf_tiny, listings.RENT_MODEL_FRAME_SQL)
    columns = [c for c in frame.columns if c != "listing_id"]
    rows = [tuple(r[frame.columns.index(c)] for c in columns) for r in frame.rows]
    holes = {c: sum(missing(r[i]) for r in rows) for i, c in enumerate(columns)}
    cells = len(rows) * len(columns)
    expected = {("overall", "all", "missing_cells"): sum(holes.values()), ("overall", "all", "total_cells"): cells,
                ("overall", "all", "missing_ratio"): sum(holes.values()) / cells,
                ("duplicates", "all", "duplicate_rows"): repeats(rows), ("duplicates", "all", "duplicate_pct"): 100 * repeats(rows) / len(rows)}
    expected |= {("missing", c, "missing_pct"): 100 * n / len(rows) for c, n in holes.items()}
    for c in listings.OUTLIER_COLUMNS:
        values = np.array([r[columns.index(c)] for r in rows if not missing(r[columns.index(c)])])
        measured = outliers(values, len(rows))
        expected |= {("outliers", c, m): measured[m] for m in ("lower", "upper", "n_outliers", "pct_outliers")}
    check(listings.data_quality_summary(spark, sf_tiny).collect(), expected)
