"""Jobs over the property listing feed: current snapshots, the rent model frame,
its exploration, data quality, preprocessing and splits.

Every job takes ``(spark, data_dir)`` and reads ``property_listings``.  The
``*_SQL`` constants state the same results in SQL over a
``property_listings`` view.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.scalar import log1p_target, nan_to_null, strip_ws
from sparktab.operators import clean as cleaning
from sparktab.operators import explore, histograms, preprocess, profile
from sparktab.operators import split as splitting
from sparktab.operators.clean import RENT_CATEGORICAL, RENT_FEATURES, RENT_NUMERIC, RENT_TARGET
from sparktab.session import job_dir
from sparktab.sources.report import report_rows, union_all, write_table
from sparktab.sources.snapshots import SnapshotTable
from sparktab.sources.tables import read_table

KEY = "listing_id"
VERSION = "saleEstimate_ingestedAt"
OUTLIER_COLUMNS = ["bedrooms", "bathrooms", "floorAreaSqM", "livingRooms", RENT_TARGET]
CORRELATION_COLUMNS = RENT_NUMERIC + [RENT_TARGET]
RENT_LIMIT = 20000.0
SPLIT_SEED = 42


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_listings")


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rent_model_frame(raw_listings(spark, data_dir))


def with_log_target(frame: DataFrame) -> DataFrame:
    return frame.withColumn("log_rent", log1p_target(RENT_TARGET))


def _nan(x: str) -> str:
    """SQL test for NaN that does not rely on parquet statistics."""
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


def _nn(x: str) -> str:
    return f"CASE WHEN {_nan(x)} THEN NULL ELSE {x} END"


LATEST_SQL = """
latest AS (
  SELECT *, count(DISTINCT saleEstimate_ingestedAt) OVER (PARTITION BY listing_id) AS n_snapshots
  FROM property_listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY saleEstimate_ingestedAt DESC) = 1)
"""

FRAME_SQL = LATEST_SQL + f""",
frame AS (
  SELECT listing_id, {_nn('bedrooms')} AS bedrooms, {_nn('bathrooms')} AS bathrooms,
         {_nn('floorAreaSqM')} AS floorAreaSqM, {_nn('livingRooms')} AS livingRooms,
         {_nn('latitude')} AS latitude, {_nn('longitude')} AS longitude, tenure, propertyType,
         currentEnergyRating, upper(regexp_replace(outcode, '^\\s+|\\s+$', '', 'g')) AS outcode,
         rentEstimate_currentPrice
  FROM latest
  WHERE rentEstimate_currentPrice IS NOT NULL AND NOT {_nan('rentEstimate_currentPrice')})
"""


def _with(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


# ---------------------------------------------------------------- snapshots and the model frame

def listings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot per home, upserted into a snapshot table keyed by listing_id."""
    listings = raw_listings(spark, data_dir)
    table = SnapshotTable(spark, f"{job_dir(spark, 'listings_latest')}/latest", key=KEY, version=VERSION)
    table.merge(listings, batch_id=0)
    return table.read()


LISTINGS_LATEST_SQL = _with(LATEST_SQL, body="SELECT * FROM latest")


def rent_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(spark, data_dir)


RENT_MODEL_FRAME_SQL = _with(FRAME_SQL, body="SELECT * FROM frame")


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_log_target(model_frame(spark, data_dir)).select(
        KEY, F.col(RENT_TARGET).alias("rent"), "log_rent")


LOG_TARGET_SQL = _with(FRAME_SQL, body="""
SELECT listing_id, rentEstimate_currentPrice AS rent,
       CASE WHEN rentEstimate_currentPrice > -1 THEN ln(1 + rentEstimate_currentPrice) END AS log_rent
FROM frame
""")

_LOG_VALUES_SQL = """
lt AS (SELECT rentEstimate_currentPrice AS rent,
              CASE WHEN rentEstimate_currentPrice > -1 THEN ln(1 + rentEstimate_currentPrice) END AS log_rent
       FROM frame),
v AS (SELECT 'rent' AS column_name, rent AS x FROM lt WHERE rent IS NOT NULL
      UNION ALL SELECT 'log_rent', log_rent FROM lt WHERE log_rent IS NOT NULL)
"""


def _rent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_log_target(model_frame(spark, data_dir)).select(F.col(RENT_TARGET).alias("rent"), "log_rent")


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return histograms.histogram(_rent_values(spark, data_dir), ["rent", "log_rent"], bins=bins)


HISTOGRAM_SQL = _with(FRAME_SQL, _LOG_VALUES_SQL, body="""
, g AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               (CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END
                - CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END) / 50 AS w
        FROM v GROUP BY column_name),
b0 AS (SELECT v.column_name, x, lo, w, least(greatest(floor((x - lo) / w), 0), 49) AS b FROM v JOIN g USING (column_name)),
c AS (SELECT column_name, CAST(CASE WHEN x < lo + b * w AND b > 0 THEN b - 1
                                    WHEN x >= lo + (b + 1) * w AND b < 49 THEN b + 1 ELSE b END AS INTEGER) AS bin,
             count(*) AS n FROM b0 GROUP BY ALL)
SELECT g.column_name, CAST(i AS INTEGER) AS bin, lo + i * w AS bin_low, lo + (i + 1) * w AS bin_high,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN range(50) AS r(i) LEFT JOIN c ON c.column_name = g.column_name AND c.bin = i
""")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(model_frame(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_pop({a}) FILTER (WHERE {both}) > 0 "
                 f"AND stddev_pop({b}) FILTER (WHERE {both}) > 0 THEN "
                 + ("1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})") + " END")
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
                         f"{r} AS r FROM frame")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _with(FRAME_SQL, body=_corr_sql())


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.iqr_outlier_summary(model_frame(spark, data_dir), OUTLIER_COLUMNS, pct_over="all")


def _iqr_sql(cols: list[str], source: str, pct_base: str = "all") -> str:
    parts = []
    for c in cols:
        parts.append(f"""
SELECT '{c}' AS column_name, q1, q3, iqr, lower, upper, n_outliers,
       CASE WHEN {'rows' if pct_base == 'all' else 'cnt'} > 0 THEN n_outliers * 100.0 / {'rows' if pct_base == 'all' else 'cnt'} ELSE 0.0 END AS pct_outliers,
       outlier_min, outlier_max
FROM (
  SELECT s.*, (SELECT count(*) FROM {source} WHERE {c} < s.lower OR {c} > s.upper) AS n_outliers,
         (SELECT min({c}) FROM {source} WHERE {c} < s.lower OR {c} > s.upper) AS outlier_min,
         (SELECT max({c}) FROM {source} WHERE {c} < s.lower OR {c} > s.upper) AS outlier_max
  FROM (SELECT count(*) AS rows, count({c}) AS cnt,
               CASE WHEN count({c}) >= 4 THEN quantile_cont({c}, 0.25) END AS q1,
               CASE WHEN count({c}) >= 4 THEN quantile_cont({c}, 0.75) END AS q3,
               CASE WHEN count({c}) >= 4 THEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS iqr,
               CASE WHEN count({c}) >= 4 THEN quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) END AS lower,
               CASE WHEN count({c}) >= 4 THEN quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) END AS upper
        FROM {source}) s)""")
    return "\nUNION ALL\n".join(parts)


IQR_OUTLIER_SUMMARY_SQL = _with(FRAME_SQL, body=_iqr_sql(OUTLIER_COLUMNS, "frame"))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.iqr_outlier_rows(model_frame(spark, data_dir), "floorAreaSqM", [KEY])


IQR_OUTLIER_ROWS_SQL = _with(FRAME_SQL, body="""
, s AS (SELECT quantile_cont(floorAreaSqM, 0.25) - 1.5 * (quantile_cont(floorAreaSqM, 0.75) - quantile_cont(floorAreaSqM, 0.25)) AS lower,
               quantile_cont(floorAreaSqM, 0.75) + 1.5 * (quantile_cont(floorAreaSqM, 0.75) - quantile_cont(floorAreaSqM, 0.25)) AS upper
        FROM frame HAVING count(floorAreaSqM) >= 4)
SELECT listing_id, floorAreaSqM, lower, upper, CASE WHEN floorAreaSqM < lower THEN 'low' ELSE 'high' END AS side
FROM frame, s WHERE floorAreaSqM < lower OR floorAreaSqM > upper
""")


def threshold_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.threshold_outliers(model_frame(spark, data_dir), RENT_TARGET, RENT_LIMIT)


THRESHOLD_OUTLIERS_SQL = _with(FRAME_SQL, body="""
SELECT 20000.0 AS threshold, count(*) FILTER (WHERE rentEstimate_currentPrice > 20000) AS n_above,
       min(rentEstimate_currentPrice) AS min_rent, max(rentEstimate_currentPrice) AS max_rent FROM frame
""")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_stats(_rent_values(spark, data_dir), ["rent", "log_rent"])


BOX_STATS_SQL = _with(FRAME_SQL, _LOG_VALUES_SQL, body="""
, q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, median, q3, lower_fence, upper_fence,
       min(x) FILTER (WHERE x >= lower_fence) AS whisker_low, max(x) FILTER (WHERE x <= upper_fence) AS whisker_high,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS n_outliers
FROM f JOIN v USING (column_name) GROUP BY ALL
""")


def feature_target_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return histograms.feature_target_grid(with_log_target(model_frame(spark, data_dir)), RENT_NUMERIC,
                                          "log_rent", bins=bins)


def _grid_sql() -> str:
    pairs = "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, {f} AS x, CASE WHEN rentEstimate_currentPrice > -1 THEN ln(1 + rentEstimate_currentPrice) END AS y FROM frame"
        for f in RENT_NUMERIC)
    return f"""
, p AS (SELECT * FROM ({pairs}) WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT feature,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM p GROUP BY feature),
b0 AS (SELECT p.feature, x, y, xlo, (xhi - xlo) / 20 AS xw, ylo, (yhi - ylo) / 20 AS yw FROM p JOIN r USING (feature)),
b1 AS (SELECT *, least(greatest(floor((x - xlo) / xw), 0), 19) AS bx, least(greatest(floor((y - ylo) / yw), 0), 19) AS by_ FROM b0)
SELECT feature,
       CAST(CASE WHEN x < xlo + bx * xw AND bx > 0 THEN bx - 1 WHEN x >= xlo + (bx + 1) * xw AND bx < 19 THEN bx + 1 ELSE bx END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y < ylo + by_ * yw AND by_ > 0 THEN by_ - 1 WHEN y >= ylo + (by_ + 1) * yw AND by_ < 19 THEN by_ + 1 ELSE by_ END AS INTEGER) AS y_bin,
       count(*) AS n
FROM b1 GROUP BY ALL
"""


FEATURE_TARGET_GRID_SQL = _with(FRAME_SQL, body=_grid_sql())

RENT_DECILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_rent_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate rent quantiles per outcode from mergeable sketches (rank error below 1 %)."""
    return explore.approx_group_quantiles(model_frame(spark, data_dir), "outcode", RENT_TARGET, RENT_DECILES,
                                          ["p10", "p25", "p50", "p75", "p90"], accuracy=accuracy)


def approx_distinct_counts(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct counts per column from HyperLogLog sketches (about 0.4 % relative error)."""
    df = raw_listings(spark, data_dir)
    cols = [c for c in df.columns if c != "history"]
    return profile.column_cardinality(df, cols, approx_lg_k=lg_k)


# ---------------------------------------------------------------- profiling of the feed

def dtype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dtype_counts(raw_listings(spark, data_dir))


def missing_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_overall(raw_listings(spark, data_dir))


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = RENT_FEATURES + [RENT_TARGET]
    snaps = cleaning.one_row_per_key(raw_listings(spark, data_dir).select(KEY, VERSION, *cols), [KEY, VERSION])
    return profile.missing_matrix(snaps, [KEY, VERSION], cols)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    df = raw_listings(spark, data_dir)
    return profile.column_cardinality(df, [c for c in df.columns if c != "history"])


# ---------------------------------------------------------------- preprocessing

def rent_preprocessor() -> Pipeline:
    """Median impute and scale the numbers; mode impute and ordinal-encode the categories."""
    return Pipeline(stages=[
        preprocess.MedianImputer(inputCols=RENT_NUMERIC),
        preprocess.PopulationScaler(inputCols=RENT_NUMERIC),
        preprocess.ModeImputer(inputCols=RENT_CATEGORICAL),
        preprocess.OrdinalCodes(inputCols=RENT_CATEGORICAL),
    ])


def current_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current home (latest snapshot), outcode trimmed and upper-cased."""
    return cleaning.listings_current(raw_listings(spark, data_dir), [KEY, *RENT_FEATURES, RENT_TARGET])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = model_frame(spark, data_dir).cache()
    stages = Pipeline(stages=[preprocess.ModeImputer(inputCols=RENT_CATEGORICAL),
                              preprocess.OrdinalCodes(inputCols=RENT_CATEGORICAL)]).fit(frame)
    return stages.transform(current_homes(spark, data_dir)).select(KEY, *RENT_CATEGORICAL)


def _mode_sql(c: str) -> str:
    return f"(SELECT {c} FROM frame WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


_CURRENT_SQL = """
cur AS (SELECT listing_id, bedrooms, bathrooms, floorAreaSqM, livingRooms, latitude, longitude, tenure, propertyType,
               currentEnergyRating, upper(regexp_replace(outcode, '^\\s+|\\s+$', '', 'g')) AS outcode,
               rentEstimate_currentPrice FROM latest)
"""


def _code_sql(c: str) -> str:
    return (f"coalesce((SELECT CAST(pos AS DOUBLE) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS pos FROM "
            f"(SELECT DISTINCT {c} AS v FROM frame WHERE {c} IS NOT NULL)) WHERE v = coalesce(cur.{c}, {_mode_sql(c)})), -1.0)")


ORDINAL_ENCODE_SQL = _with(FRAME_SQL, _CURRENT_SQL, body="SELECT listing_id, "
                           + ", ".join(f"{_code_sql(c)} AS {c}" for c in RENT_CATEGORICAL) + " FROM cur")


def fitted_rent_preprocessor(frame: DataFrame):
    return rent_preprocessor().fit(frame)


def rent_features(model, homes: DataFrame) -> DataFrame:
    out = model.transform(homes)
    return out.select(KEY, *[F.col(c).cast("double") for c in RENT_FEATURES], log1p_target(RENT_TARGET).alias("log_rent"))


def rent_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing fitted on homes with a rent, saved, reloaded and applied to every current home."""
    from pyspark.ml import PipelineModel
    model = fitted_rent_preprocessor(model_frame(spark, data_dir).cache())
    path = f"{job_dir(spark, 'rent_preprocess')}/model"
    model.save(path)
    return rent_features(PipelineModel.load(path), current_homes(spark, data_dir))


def _scaled_sql(c: str) -> str:
    imp = f"coalesce({_nn('cur.' + c)}, (SELECT quantile_cont({c}, 0.5) FROM frame))"
    st = (f"(SELECT avg(coalesce({c}, m)) AS a, stddev_pop(coalesce({c}, m)) AS s FROM frame, "
          f"(SELECT quantile_cont({c}, 0.5) AS m FROM frame))")
    return (f"(({imp}) - (SELECT a FROM {st})) / (SELECT CASE WHEN s = 0 OR s IS NULL THEN 1 ELSE s END FROM {st})")


RENT_PREPROCESS_SQL = _with(FRAME_SQL, _CURRENT_SQL, body="SELECT listing_id, "
                            + ", ".join(f"{_scaled_sql(c)} AS {c}" for c in RENT_NUMERIC) + ", "
                            + ", ".join(f"{_code_sql(c)} AS {c}" for c in RENT_CATEGORICAL)
                            + f", CASE WHEN rentEstimate_currentPrice > -1 AND NOT {_nan('rentEstimate_currentPrice')} "
                              "THEN ln(1 + rentEstimate_currentPrice) END AS log_rent FROM cur")


# ---------------------------------------------------------------- splits and samples

def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.train_val_test_split(model_frame(spark, data_dir).select(KEY), KEY, seed=SPLIT_SEED)


def kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.kfold(model_frame(spark, data_dir).select(KEY), KEY, k=5)


KFOLD_SQL = _with(FRAME_SQL, body="""
, o AS (SELECT listing_id, row_number() OVER (ORDER BY listing_id) AS r, count(*) OVER () AS n FROM frame),
p AS (SELECT *, n // 5 AS q, n % 5 AS m FROM o)
SELECT listing_id, CAST(CASE WHEN r <= m * (q + 1) THEN (r - 1) // (q + 1) ELSE m + (r - 1 - m * (q + 1)) // q END AS INTEGER) AS fold
FROM p
""")


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.bootstrap_sample(model_frame(spark, data_dir).select(KEY), KEY, 0.2, seed=SPLIT_SEED)


# ---------------------------------------------------------------- whole job

def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall and per-column missing share, duplicates and IQR outliers of the model frame."""
    frame = model_frame(spark, data_dir).drop(KEY).cache()
    cols = frame.columns
    overall = profile.missing_overall(frame)
    parts = [report_rows(overall, "overall", "all", ["missing_cells", "total_cells", "missing_ratio"])]
    miss = profile.missing_report(frame)
    parts.append(report_rows(miss, "missing", F.col("column_name"), ["missing_pct"]))
    dups = profile.duplicate_count(frame, {"all": cols})
    parts.append(report_rows(dups, "duplicates", "all", ["duplicate_rows", "duplicate_pct"]))
    out = explore.iqr_outlier_summary(frame, OUTLIER_COLUMNS, pct_over="all")
    parts.append(report_rows(out, "outliers", F.col("column_name"), ["lower", "upper", "n_outliers", "pct_outliers"]))
    return write_table(union_all(parts), f"{job_dir(spark, 'data_quality_summary')}/report")


def listings_history_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per earlier sale in the history of each home's latest snapshot."""
    latest = cleaning.latest_snapshots(raw_listings(spark, data_dir), KEY, VERSION,
                                       [KEY, VERSION, "outcode", "history"], count_name=None)
    sales = latest.select(KEY, "outcode", F.posexplode("history").alias("at", "sale")).where("sale IS NOT NULL")
    day = F.when(F.col("sale.date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("sale.date").try_cast("date"))
    return sales.select(KEY, (F.col("at") + 1).alias("position"), F.upper(strip_ws("outcode")).alias("outcode"),
                        day.alias("sale_date"), F.col("sale.price").alias("price"),
                        nan_to_null("sale.percentageChange").alias("percentage_change"),
                        F.col("sale.numericChange").alias("numeric_change"))
