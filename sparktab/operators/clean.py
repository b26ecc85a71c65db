"""Cleaning, de-duplication and current-snapshot selection.

All of these are single aggregations or projections: de-duplication is a
``groupBy`` with map-side partial aggregation, so a key that holds a large
share of the rows is collapsed before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import collapse_ws, nan_to_null, quoted, strip_ws

PASSENGER_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp",
                     "Parch", "Ticket", "Fare", "Cabin", "Embarked"]

# Recognised spellings after trimming and lower-casing.
SEX_CODES = {"male": "male", "female": "female", "m": "male", "f": "female"}
PORT_CODES = ["S", "C", "Q"]

MAX_AGE = 120.0


def one_row_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where rows sharing a key are copies.

    Copies collapse on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    agg = [F.first(quoted(c)).alias(c) for c in others]
    return df.groupBy(*[quoted(k) for k in keys]).agg(*agg).select(*[quoted(c) for c in df.columns])


def normalize_sex(c) -> F.Column:
    norm = F.lower(strip_ws(c))
    expr = None
    for raw, canonical in SEX_CODES.items():
        expr = F.when(norm == raw, F.lit(canonical)) if expr is None else expr.when(
            norm == raw, F.lit(canonical))
    return expr


def normalize_port(c) -> F.Column:
    norm = F.upper(strip_ws(c))
    return F.when(norm.isin(*PORT_CODES), norm)


def manifest_clean(manifest: DataFrame) -> DataFrame:
    """One validated row per PassengerId.

    Sex and Embarked are normalised to their canonical codes (others become
    NULL), names get their white space tidied, NaN becomes NULL, and ages
    outside 0..120 and negative fares become NULL; ``age_invalid`` flags the
    ages that were removed for being out of range.
    """
    deduped = one_row_per_key(manifest.select(*PASSENGER_COLUMNS), "PassengerId")
    age = nan_to_null("Age")
    fare = nan_to_null("Fare")
    age_bad = (age < 0) | (age > MAX_AGE)
    return deduped.select(
        "PassengerId", "Survived", "Pclass",
        collapse_ws("Name").alias("Name"),
        normalize_sex(F.col("Sex")).alias("Sex"),
        F.when(~age_bad, age).alias("Age"),
        "SibSp", "Parch", "Ticket",
        F.when(fare >= 0, fare).alias("Fare"),
        "Cabin",
        normalize_port(F.col("Embarked")).alias("Embarked"),
        F.coalesce(age_bad, F.lit(False)).alias("age_invalid"),
    )


def latest_snapshots(df: DataFrame, key: str, version: str, columns: Iterable[str] | None = None,
                     count_name: str | None = "n_snapshots") -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    Rows equal in (key, version) are copies.  They are collapsed first only if
    snapshots are counted; without a count, one shuffle is enough.  All steps
    are partial aggregations, so a home with very many snapshots is reduced on
    the map side.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    payload = [c for c in cols if c not in (key, version)]
    snaps = df.select(key, version, *payload)
    if count_name:
        snaps = one_row_per_key(snaps, [key, version])
    packed = F.struct(*[quoted(c) for c in [version] + payload])
    aggs = [F.max_by(packed, quoted(version)).alias("_w")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = snaps.groupBy(key).agg(*aggs)
    select = [quoted(c) if c == key else F.col("_w")[c].alias(c) for c in cols]
    if count_name:
        select.append(F.col(count_name))
    return out.select(*select)


# Columns that are known only with (or after) the target and must never be features.
LISTING_LEAKAGE = ["rentEstimate_lowerPrice", "rentEstimate_upperPrice",
                   "saleEstimate_lowerPrice", "saleEstimate_currentPrice",
                   "saleEstimate_upperPrice", "saleEstimate_valueChange_numericChange",
                   "saleEstimate_valueChange_percentageChange"]
RENT_NUMERIC = ["bedrooms", "bathrooms", "floorAreaSqM", "livingRooms", "latitude", "longitude"]
RENT_CATEGORICAL = ["tenure", "propertyType", "currentEnergyRating", "outcode"]
RENT_FEATURES = RENT_NUMERIC + RENT_CATEGORICAL
RENT_TARGET = "rentEstimate_currentPrice"


class LeakageError(ValueError):
    """A feature list names a column that leaks the target."""


def check_no_leakage(features: Sequence[str], leakage: Sequence[str]) -> None:
    bad = [f for f in features if f in set(leakage)]
    if bad:
        raise LeakageError(f"feature list contains leakage columns: {bad}")


def select_features(df: DataFrame, features: Sequence[str], target: str, id_col: str | None = None,
                    leakage: Sequence[str] = ()) -> DataFrame:
    """Project an allow-list of features and the target, rejecting leakage."""
    check_no_leakage(features, leakage)
    missing = [c for c in list(features) + [target] if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    cols = ([id_col] if id_col else []) + list(features) + [target]
    return df.select(*[quoted(c) for c in cols])


def listings_current(listings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshot per home with outcode trimmed and upper-cased."""
    cols = list(columns) if columns is not None else None
    if cols is not None:
        for needed in ("listing_id", "saleEstimate_ingestedAt"):
            if needed not in cols:
                cols.append(needed)
    latest = latest_snapshots(listings, "listing_id", "saleEstimate_ingestedAt", cols,
                              count_name=None)
    if "outcode" in latest.columns:
        latest = latest.withColumn("outcode", F.upper(strip_ws("outcode")))
    return latest


def rent_model_frame(listings: DataFrame, features: Sequence[str] = tuple(RENT_FEATURES),
                     target: str = RENT_TARGET) -> DataFrame:
    """Features and target of current homes that have a rent; leakage rejected."""
    check_no_leakage(features, LISTING_LEAKAGE)
    latest = listings_current(listings, ["listing_id", *features, target])
    frame = select_features(latest, features, target, id_col="listing_id", leakage=LISTING_LEAKAGE)
    doubles = {f.name for f in frame.schema.fields if f.dataType.typeName() in ("double", "float")}
    frame = frame.select(*[nan_to_null(quoted(c)).alias(c) if c in doubles else quoted(c)
                           for c in frame.columns])
    return frame.filter(F.col(target).isNotNull())
