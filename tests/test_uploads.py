"""Upload parsing and merging against a line-by-line Python reading of the same files."""

import csv
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparktab.plans import uploads as U
from sparktab.sources.uploads import csv_fields, parse_double, parse_long

NULLS = {"", "NA", "N/A", "null", "NaN"}
LONGS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
DOUBLES = {"Age", "Fare"}


def _num(v, as_long):
    if v is None:
        return None
    t = v.strip()
    try:
        if as_long:
            try:
                return int(t)
            except ValueError:
                d = float(t)
                return int(d) if math.isfinite(d) and d == math.floor(d) else None
        d = float(t)
        return None if math.isnan(d) else d
    except ValueError:
        return None


def brute_force(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "manifest_lines.parquet")).to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_id"], []).append(r)
    good, bad = {}, {}
    for fid, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = None
        for r in lines:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1:
                header = next(csv.reader([text]))
                pos = {}
                for i, h in enumerate(header):
                    for c in U.MANIFEST_SCHEMA:
                        if h.strip().lower() == c.lower() and c not in pos:
                            pos[c] = i
                continue
            if text.strip() == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad[(fid, r["line_no"])] = "field_count"
                continue
            out = {}
            for c in U.MANIFEST_SCHEMA:
                v = fields[pos[c]] if c in pos else None
                v = None if v in NULLS else v
                out[c] = _num(v, c in LONGS) if (c in LONGS or c in DOUBLES) else v
            if out["PassengerId"] is None:
                bad[(fid, r["line_no"])] = "no_PassengerId"
                continue
            good[(fid, r["line_no"])] = out
    return good, bad


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_csv_ingest_matches_python_csv(spark, which, request):
    data_dir = request.getfixturevalue(which)
    good, bad = brute_force(data_dir)
    typed, quarantine = U.parse_lines(U.raw_lines(spark, data_dir))
    got = {(r["file_id"], r["line_no"]): {c: r[c] for c in U.MANIFEST_SCHEMA} for r in typed.collect()}
    got_bad = {(r["file_id"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert got_bad == bad
    assert got.keys() == good.keys()
    for k, row in good.items():
        assert got[k] == row, (k, got[k], row)


def test_upsert_latest_upload_wins(spark, sf_small):
    good, _ = brute_force(sf_small)
    files = {r["file_id"]: r["received_at"] for r in
             pq.read_table(os.path.join(sf_small, "manifest_lines.parquet")).to_pylist()}
    base = {}
    for r in pq.read_table(os.path.join(sf_small, "manifest.parquet")).to_pylist():
        base[r["PassengerId"]] = dict(r, source="manifest")
    headers = {}
    for r in pq.read_table(os.path.join(sf_small, "manifest_lines.parquet")).to_pylist():
        if r["line_no"] == 1:
            text = r["line"].rstrip("\r")
            names = {h.strip().lower() for h in next(csv.reader([text]))}
            headers[r["file_id"]] = {c for c in U.MANIFEST_SCHEMA if c.lower() in names}
    for (fid, line_no), row in sorted(good.items(), key=lambda kv: (files[kv[0][0]], kv[0][0], kv[0][1])):
        pid = row["PassengerId"]
        cur = base.get(pid, {c: None for c in U.MANIFEST_SCHEMA})
        for c in headers[fid]:
            cur[c] = row[c]
        cur["source"] = "upload"
        base[pid] = cur
    merged = {r["PassengerId"]: r.asDict() for r in U.manifest_upsert(spark, sf_small).collect()}
    assert merged.keys() == base.keys()
    for pid, row in base.items():
        for c in list(U.MANIFEST_SCHEMA) + ["source"]:
            a, b = merged[pid][c], row[c]
            if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
                continue
            assert a == b, (pid, c, a, b)


def test_very_long_quoted_fields(spark):
    long_name = 'a ""b"", ' * 20_000
    row = spark.createDataFrame([(f'1,"{long_name}",2',)], "line string").select(csv_fields(F.col("line")).alias("f")).first()
    assert row.f == ["1", long_name.replace('""', '"'), "2"]


def test_only_decimal_numbers_are_numbers(spark):
    values = ["5f", "5d", "0x1p3", "Infinity", " 22.0 ", "1e3", "-.5", "."]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        parse_double(F.col("v")).alias("d"), parse_long(F.col("v")).alias("i")).collect()
    assert [r.d for r in rows] == [None] * 4 + [22.0, 1000.0, -0.5, None]
    assert [r.i for r in rows] == [None] * 4 + [22, 1000, None, None]
