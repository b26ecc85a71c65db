"""Jobs over the passenger manifest: profiling, exploration, features and preprocessing.

Every job takes ``(spark, data_dir)``, reads the ``manifest`` table of
``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over a ``manifest`` view; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions import scalar
from sparktab.operators import clean as cleaning
from sparktab.operators import explore, histograms, preprocess, profile
from sparktab.operators import split as splitting
from sparktab.session import job_dir
from sparktab.sources.csv_io import csv_scan, csv_sink
from sparktab.sources.report import report_rows, union_all, write_table
from sparktab.sources.tables import read_table

TARGET = "Survived"
ID = "PassengerId"
NUMERIC = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
CATEGORICAL = ["Sex", "Embarked"]
FEATURE_DUPLICATE_SET = ["Pclass", "Sex", "Age", "SibSp", "Parch", "Embarked"]
DECLARED_TYPES = {"PassengerId": "integer", "Survived": "integer", "Pclass": "integer",
                  "Name": "string", "Sex": "string", "Age": "float", "SibSp": "integer",
                  "Parch": "integer", "Ticket": "string", "Fare": "float", "Cabin": "string",
                  "Embarked": "string"}
SPLIT_SEED = 123


def raw_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def clean_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.manifest_clean(raw_manifest(spark, data_dir))


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col(TARGET).isNotNull())


# The cleaning rules in SQL, shared by the statements below.
MANIFEST_CLEAN_SQL = r"""
SELECT PassengerId, Survived, Pclass,
       regexp_replace(regexp_replace(Name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS Name,
       CASE lower(regexp_replace(Sex, '^\s+|\s+$', '', 'g'))
            WHEN 'male' THEN 'male' WHEN 'm' THEN 'male'
            WHEN 'female' THEN 'female' WHEN 'f' THEN 'female' END AS Sex,
       CASE WHEN (NOT isfinite(Age) AND NOT isinf(Age)) OR Age < 0 OR Age > 120 THEN NULL ELSE Age END AS Age,
       SibSp, Parch, Ticket,
       CASE WHEN (NOT isfinite(Fare) AND NOT isinf(Fare)) OR Fare < 0 THEN NULL ELSE Fare END AS Fare,
       Cabin,
       CASE WHEN upper(regexp_replace(Embarked, '^\s+|\s+$', '', 'g')) IN ('S', 'C', 'Q')
            THEN upper(regexp_replace(Embarked, '^\s+|\s+$', '', 'g')) END AS Embarked,
       coalesce(NOT (NOT isfinite(Age) AND NOT isinf(Age)) AND (Age < 0 OR Age > 120), false) AS age_invalid
FROM manifest
QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
"""


def _with_clean(sql: str) -> str:
    return f"WITH clean AS ({MANIFEST_CLEAN_SQL})\n{sql}"


# ---------------------------------------------------------------- cleaning

def manifest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated row per passenger, written as a table and read back."""
    out = job_dir(spark, "manifest_clean")
    return write_table(clean_manifest(spark, data_dir), f"{out}/manifest_clean")




# ---------------------------------------------------------------- profiling

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_overview(raw_manifest(spark, data_dir))


TABLE_OVERVIEW_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(PassengerId) AS c1, count(Survived) AS c2, count(Pclass) AS c3, count(Name) AS c4,
         count(Sex) AS c5, count(CASE WHEN NOT (NOT isfinite(Age) AND NOT isinf(Age)) THEN 1 END) AS c6, count(SibSp) AS c7,
         count(Parch) AS c8, count(Ticket) AS c9, count(CASE WHEN NOT (NOT isfinite(Fare) AND NOT isinf(Fare)) THEN 1 END) AS c10,
         count(Cabin) AS c11, count(Embarked) AS c12
  FROM manifest)
SELECT * FROM (
  SELECT 1 AS position, 'PassengerId' AS column_name, 'bigint' AS data_type, n AS rows, c1 AS non_missing, n - c1 AS missing FROM c
  UNION ALL SELECT 2, 'Survived', 'bigint', n, c2, n - c2 FROM c
  UNION ALL SELECT 3, 'Pclass', 'bigint', n, c3, n - c3 FROM c
  UNION ALL SELECT 4, 'Name', 'string', n, c4, n - c4 FROM c
  UNION ALL SELECT 5, 'Sex', 'string', n, c5, n - c5 FROM c
  UNION ALL SELECT 6, 'Age', 'double', n, c6, n - c6 FROM c
  UNION ALL SELECT 7, 'SibSp', 'bigint', n, c7, n - c7 FROM c
  UNION ALL SELECT 8, 'Parch', 'bigint', n, c8, n - c8 FROM c
  UNION ALL SELECT 9, 'Ticket', 'string', n, c9, n - c9 FROM c
  UNION ALL SELECT 10, 'Fare', 'double', n, c10, n - c10 FROM c
  UNION ALL SELECT 11, 'Cabin', 'string', n, c11, n - c11 FROM c
  UNION ALL SELECT 12, 'Embarked', 'string', n, c12, n - c12 FROM c)
"""


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.validate_schema(raw_manifest(spark, data_dir), DECLARED_TYPES)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_roles(raw_manifest(spark, data_dir), target=TARGET, id_col=ID)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_report(raw_manifest(spark, data_dir))


MISSING_REPORT_SQL = """
WITH m AS (
  SELECT count(*) AS n,
         count(*) - count(PassengerId) AS PassengerId, count(*) - count(Survived) AS Survived,
         count(*) - count(Pclass) AS Pclass, count(*) - count(Name) AS Name, count(*) - count(Sex) AS Sex,
         count(*) FILTER (WHERE Age IS NULL OR (NOT isfinite(Age) AND NOT isinf(Age))) AS Age, count(*) - count(SibSp) AS SibSp,
         count(*) - count(Parch) AS Parch, count(*) - count(Ticket) AS Ticket,
         count(*) FILTER (WHERE Fare IS NULL OR (NOT isfinite(Fare) AND NOT isinf(Fare))) AS Fare, count(*) - count(Cabin) AS Cabin,
         count(*) - count(Embarked) AS Embarked
  FROM manifest),
l AS (UNPIVOT m ON PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
      INTO NAME column_name VALUE missing_count)
SELECT column_name, missing_count,
       CASE WHEN n > 0 THEN missing_count * 100.0 / n ELSE 0.0 END AS missing_pct,
       CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
FROM l
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = raw_manifest(spark, data_dir)
    return profile.duplicate_count(df, {"all": cleaning.PASSENGER_COLUMNS,
                                        "features": FEATURE_DUPLICATE_SET})


DUPLICATE_COUNT_SQL = """
SELECT 'all' AS column_set, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM manifest)) AS duplicate_rows,
       CASE WHEN count(*) > 0 THEN (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM manifest))) * 100.0 / count(*) ELSE 0.0 END AS duplicate_pct
FROM manifest
UNION ALL
SELECT 'features', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT Pclass, Sex, Age, SibSp, Parch, Embarked FROM manifest)),
       CASE WHEN count(*) > 0 THEN (count(*) - (SELECT count(*) FROM (SELECT DISTINCT Pclass, Sex, Age, SibSp, Parch, Embarked FROM manifest))) * 100.0 / count(*) ELSE 0.0 END
FROM manifest
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(raw_manifest(spark, data_dir), cleaning.PASSENGER_COLUMNS, k=10)


DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT *, count(*) OVER (PARTITION BY PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch,
                                         Ticket, Fare, Cabin, Embarked) AS k
  FROM manifest)
SELECT CAST(row_number() OVER (ORDER BY PassengerId NULLS LAST, Survived NULLS LAST, Pclass NULLS LAST,
            Name NULLS LAST, Sex NULLS LAST, Age NULLS LAST, SibSp NULLS LAST, Parch NULLS LAST,
            Ticket NULLS LAST, Fare NULLS LAST, Cabin NULLS LAST, Embarked NULLS LAST) AS INTEGER) AS position,
       PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM g WHERE k >= 2
ORDER BY position LIMIT 10
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(raw_manifest(spark, data_dir), ["Pclass", "Sex", "Embarked"], ID, k=5)


DISTINCT_VALUES_SQL = """
WITH l AS (
  SELECT 'Pclass' AS column_name, CAST(Pclass AS VARCHAR) AS value, PassengerId FROM manifest
  UNION ALL SELECT 'Sex', Sex, PassengerId FROM manifest
  UNION ALL SELECT 'Embarked', Embarked, PassengerId FROM manifest),
f AS (SELECT column_name, value, min(PassengerId) AS first_passenger_id FROM l
      WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, ord, value, first_passenger_id FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_passenger_id, value) AS INTEGER) AS ord
  FROM f) WHERE ord <= 5
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
    return profile.describe_numeric(raw_manifest(spark, data_dir), cols)


def _describe_sql(cols: list[str], source: str, by: str | None = None) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN (NOT isfinite(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        key = f"{by}, " if by else ""
        group = f" GROUP BY {by}" if by else ""
        parts.append(
            f"SELECT {key}'{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {source}{group}")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql(["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"],
                                     "manifest")


# ---------------------------------------------------------------- exploration

def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_counts(clean_manifest(spark, data_dir), ["Pclass", "Sex", "Embarked", "SibSp", "Parch"])


VALUE_COUNTS_SQL = _with_clean("""
, l AS (
  SELECT 'Pclass' AS column_name, CAST(Pclass AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'Sex', Sex FROM clean
  UNION ALL SELECT 'Embarked', Embarked FROM clean
  UNION ALL SELECT 'SibSp', CAST(SibSp AS VARCHAR) FROM clean
  UNION ALL SELECT 'Parch', CAST(Parch AS VARCHAR) FROM clean)
SELECT column_name, value, count(*) AS n,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM l WHERE value IS NOT NULL GROUP BY column_name, value
""")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_balance(clean_manifest(spark, data_dir), TARGET)


CLASS_BALANCE_SQL = _with_clean("""
, c AS (SELECT count(*) FILTER (WHERE Survived = 0) AS n0, count(*) FILTER (WHERE Survived = 1) AS n1,
               count(*) AS n FROM clean WHERE Survived IS NOT NULL),
s AS (SELECT *, CASE WHEN n > 0 THEN n0 * 1.0 / n ELSE 0.0 END AS s0,
                CASE WHEN n > 0 THEN n1 * 1.0 / n ELSE 0.0 END AS s1,
                CASE WHEN n1 > 0 THEN n0 * 1.0 / n1 END AS ratio FROM c)
SELECT CAST(0 AS BIGINT) AS Survived, n0 AS n, s0 AS share, ratio AS ratio_neg_pos, abs(s0 - s1) > 0.10 AS imbalanced FROM s
UNION ALL
SELECT CAST(1 AS BIGINT), n1, s1, ratio, abs(s0 - s1) > 0.10 FROM s
""")


RATE_GROUPINGS = [["Sex"], ["Pclass"], ["Pclass", "Sex"]]


def _rates(spark: SparkSession, data_dir: str, groupings=None) -> DataFrame:
    rates = explore.target_rate_by(clean_manifest(spark, data_dir), TARGET, groupings or RATE_GROUPINGS,
                                   rate_name="survival_rate")
    return rates.select("grouping", "Pclass", "Sex", "n", "survival_rate")


def target_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(spark, data_dir)


TARGET_RATE_BY_SQL = _with_clean("""
, lab AS (SELECT * FROM clean WHERE Survived IS NOT NULL)
SELECT 'Sex' AS grouping, CAST(NULL AS BIGINT) AS Pclass, Sex, count(*) AS n, avg(Survived) AS survival_rate
FROM lab WHERE Sex IS NOT NULL GROUP BY Sex
UNION ALL
SELECT 'Pclass', Pclass, NULL, count(*), avg(Survived) FROM lab WHERE Pclass IS NOT NULL GROUP BY Pclass
UNION ALL
SELECT 'Pclass,Sex', Pclass, Sex, count(*), avg(Survived) FROM lab
WHERE Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY Pclass, Sex
""")


def target_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = _rates(spark, data_dir, [["Pclass", "Sex"]])
    return explore.target_rate_pivot(rates, "Pclass", "Sex", "survival_rate", [1, 2, 3], ["female", "male"])


TARGET_RATE_PIVOT_SQL = _with_clean("""
, r AS (SELECT Pclass, Sex, avg(Survived) AS rate FROM clean
        WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY ALL),
k AS (SELECT CAST(unnest([1, 2, 3]) AS BIGINT) AS Pclass)
SELECT k.Pclass,
       max(CASE WHEN r.Sex = 'female' THEN r.rate END) AS female,
       max(CASE WHEN r.Sex = 'male' THEN r.rate END) AS male
FROM k LEFT JOIN r ON k.Pclass = r.Pclass GROUP BY k.Pclass
""")


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = _rates(spark, data_dir, [["Pclass", "Sex"]])
    return explore.extreme_groups(rates, ["Pclass", "Sex"], "survival_rate", extra=["n"])


EXTREME_GROUPS_SQL = _with_clean("""
, r AS (SELECT Pclass, Sex, count(*) AS n, avg(Survived) AS survival_rate FROM clean
        WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY ALL)
SELECT 'highest' AS which, * FROM (SELECT * FROM r ORDER BY survival_rate DESC, Pclass, Sex LIMIT 1)
UNION ALL
SELECT 'lowest', * FROM (SELECT * FROM r ORDER BY survival_rate, Pclass, Sex LIMIT 1)
""")


def grouped_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grouped_describe(labelled(clean_manifest(spark, data_dir)), TARGET, ["Age", "Fare"])


GROUPED_DESCRIBE_SQL = _with_clean(
    ", lab AS (SELECT * FROM clean WHERE Survived IS NOT NULL)\n"
    + _describe_sql(["Age", "Fare"], "lab", by="Survived"))


def highest_fares(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest fares (NULLs last, ties by id) with their 1-based position."""
    top = (clean_manifest(spark, data_dir)
           .orderBy(F.col("Fare").desc_nulls_last(), F.col(ID)).limit(k)
           .select(ID, "Pclass", "Fare", "Ticket"))
    # The window sees at most k rows.
    pos = F.row_number().over(Window.orderBy(F.col("Fare").desc_nulls_last(), F.col(ID)))
    return top.withColumn("position", pos.cast("int")).select("position", ID, "Pclass", "Fare", "Ticket")


HIGHEST_FARES_SQL = _with_clean("""
SELECT CAST(row_number() OVER (ORDER BY Fare DESC NULLS LAST, PassengerId) AS INTEGER) AS position,
       PassengerId, Pclass, Fare, Ticket
FROM clean ORDER BY position LIMIT 10
""")


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms.histogram_by_class(labelled(clean_manifest(spark, data_dir)), ["Age", "Fare"],
                                         TARGET, [0, 1], bins=30, constant_pad=0.5)


def _class_hist_sql(pad: float, density: bool) -> str:
    body = f"""
, v AS (SELECT 'Age' AS column_name, Survived, Age AS x FROM clean WHERE Survived IS NOT NULL AND Age IS NOT NULL
        UNION ALL SELECT 'Fare', Survived, Fare FROM clean WHERE Survived IS NOT NULL AND Fare IS NOT NULL),
names AS (SELECT unnest(['Age', 'Fare']) AS column_name),
r0 AS (SELECT names.column_name, min(x) AS mn, max(x) AS mx FROM names LEFT JOIN v USING (column_name) GROUP BY ALL),
r AS (SELECT column_name,
             CASE WHEN mn IS NULL THEN {0.0 if density else 'NULL'} WHEN mn = mx THEN mn - {pad} ELSE mn END AS lo,
             CASE WHEN mn IS NULL THEN {1.0 if density else 'NULL'} WHEN mn = mx THEN mx + {pad} ELSE mx END AS hi
      FROM r0),
g AS (SELECT column_name, lo, (hi - lo) / 30 AS w FROM r WHERE lo IS NOT NULL),
b0 AS (SELECT v.column_name, v.Survived, v.x, g.lo, g.w,
              least(greatest(floor((v.x - g.lo) / g.w), 0), 29) AS b FROM v JOIN g USING (column_name)),
b AS (SELECT column_name, Survived,
             CAST(CASE WHEN x < lo + b * w AND b > 0 THEN b - 1
                       WHEN x >= lo + (b + 1) * w AND b < 29 THEN b + 1 ELSE b END AS INTEGER) AS bin
      FROM b0),
c AS (SELECT column_name, bin, Survived, count(*) AS n FROM b GROUP BY ALL),
t AS (SELECT column_name, Survived, count(*) AS total FROM v GROUP BY ALL),
grid AS (SELECT g.column_name, CAST(i AS INTEGER) AS bin, s.Survived, g.lo + i * g.w AS bin_low,
                g.lo + (i + 1) * g.w AS bin_high, g.w
         FROM g, range(30) AS r(i), (SELECT CAST(unnest([0, 1]) AS BIGINT) AS Survived) s)
SELECT grid.column_name, grid.bin, grid.Survived, bin_low, bin_high, coalesce(c.n, 0) AS n,
       {"coalesce(coalesce(c.n, 0) * 1.0 / (t.total * grid.w), 0.0) AS density" if density else
        "sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.column_name, grid.bin ORDER BY grid.Survived) AS stacked"}
FROM grid LEFT JOIN c USING (column_name, bin, Survived) LEFT JOIN t USING (column_name, Survived)
"""
    return _with_clean(body)


HISTOGRAM_BY_CLASS_SQL = _class_hist_sql(0.5, density=False)


def histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms.histogram_density(labelled(clean_manifest(spark, data_dir)), ["Age", "Fare"],
                                        TARGET, [0, 1], bins=30, constant_pad=1.0, empty_range=(0.0, 1.0))


HISTOGRAM_DENSITY_SQL = _class_hist_sql(1.0, density=True)


def histogram_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms.histogram_per_group(labelled(clean_manifest(spark, data_dir)), "Age", TARGET,
                                          bins=30, constant_pad=0.5)


HISTOGRAM_PER_GROUP_SQL = _with_clean("""
, v AS (SELECT Survived, Age AS x FROM clean WHERE Survived IS NOT NULL AND Age IS NOT NULL),
g AS (SELECT Survived, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY Survived),
g2 AS (SELECT Survived, lo, (hi - lo) / 30 AS w FROM g),
b0 AS (SELECT v.Survived, x, lo, w, least(greatest(floor((x - lo) / w), 0), 29) AS b FROM v JOIN g2 USING (Survived)),
c AS (SELECT Survived, CAST(CASE WHEN x < lo + b * w AND b > 0 THEN b - 1
                                 WHEN x >= lo + (b + 1) * w AND b < 29 THEN b + 1 ELSE b END AS INTEGER) AS bin,
             count(*) AS n FROM b0 GROUP BY ALL)
SELECT g2.Survived, CAST(i AS INTEGER) AS bin, lo + i * w AS bin_low, lo + (i + 1) * w AS bin_high,
       coalesce(c.n, 0) AS n
FROM g2 CROSS JOIN range(30) AS r(i) LEFT JOIN c ON c.Survived = g2.Survived AND c.bin = i
""")


# ---------------------------------------------------------------- derived features

def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_manifest(spark, data_dir).select(ID, scalar.extract_title("Name").alias("title"))


_TITLE_SQL = r"""CASE WHEN Name IS NULL OR regexp_extract(Name, ',\s*([^\.]+)\.', 0) = '' THEN 'Unknown'
     ELSE regexp_replace(regexp_extract(Name, ',\s*([^\.]+)\.', 1), '^\s+|\s+$', '', 'g') END"""

EXTRACT_TITLE_SQL = _with_clean(f"SELECT PassengerId, {_TITLE_SQL} AS title FROM clean")

_GROUP_SQL = """CASE WHEN title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                        'Jonkheer', 'Dona') THEN 'Rare'
     WHEN title IN ('Mlle', 'Ms') THEN 'Miss' WHEN title = 'Mme' THEN 'Mrs' ELSE title END"""


def group_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = extract_title(spark, data_dir)
    return titles.withColumn("title_group", scalar.group_titles("title"))


GROUP_TITLES_SQL = _with_clean(
    f", t AS (SELECT PassengerId, {_TITLE_SQL} AS title FROM clean)\n"
    f"SELECT PassengerId, title, {_GROUP_SQL} AS title_group FROM t")


def family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_manifest(spark, data_dir)
    return (df.select(ID, scalar.family_size("SibSp", "Parch").alias("family_size"))
            .withColumn("is_alone", scalar.is_alone("family_size")))


FAMILY_SIZE_SQL = _with_clean("""
SELECT PassengerId, SibSp + Parch + 1 AS family_size,
       CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_alone FROM clean
""")

ENGINEERED_COLUMNS = [ID, TARGET, "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
                      "Title", "FamilySize", "IsAlone"]


def engineered(df: DataFrame) -> DataFrame:
    return preprocess.PassengerFeatures().transform(df).select(*ENGINEERED_COLUMNS)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineered(clean_manifest(spark, data_dir))


ENGINEER_FEATURES_SQL = _with_clean(
    f", t AS (SELECT *, {_TITLE_SQL} AS title FROM clean)\n"
    f"SELECT PassengerId, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked, {_GROUP_SQL} AS Title, "
    "SibSp + Parch + 1 AS FamilySize, CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone "
    "FROM t")


# ---------------------------------------------------------------- fitted preprocessing

def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_manifest(spark, data_dir)
    model = preprocess.MedianImputer(inputCols=NUMERIC).fit(labelled(df))
    return model.transform(df).select(ID, *NUMERIC)


_MEDIANS_SQL = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in NUMERIC)
IMPUTE_MEDIAN_SQL = _with_clean(
    f", med AS (SELECT {_MEDIANS_SQL} FROM clean WHERE Survived IS NOT NULL)\n"
    "SELECT PassengerId, " + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in NUMERIC)
    + " FROM clean, med")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_manifest(spark, data_dir)
    model = preprocess.ModeImputer(inputCols=CATEGORICAL).fit(labelled(df))
    return model.transform(df).select(ID, *CATEGORICAL)


def _mode_sql(c: str, source: str) -> str:
    return (f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_MODE_SQL = _with_clean(
    ", lab AS (SELECT * FROM clean WHERE Survived IS NOT NULL)\n"
    f"SELECT PassengerId, coalesce(Sex, {_mode_sql('Sex', 'lab')}) AS Sex, "
    f"coalesce(Embarked, {_mode_sql('Embarked', 'lab')}) AS Embarked FROM clean")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_manifest(spark, data_dir)
    fit_rows = labelled(df)
    imputer = preprocess.MedianImputer(inputCols=NUMERIC).fit(fit_rows)
    imputed = imputer.transform(df)
    scaler = preprocess.PopulationScaler(inputCols=NUMERIC).fit(labelled(imputed))
    return scaler.transform(imputed).select(ID, *NUMERIC)


STANDARD_SCALE_SQL = _with_clean(
    f", med AS (SELECT {_MEDIANS_SQL} FROM clean WHERE Survived IS NOT NULL),\n"
    "imp AS (SELECT PassengerId, Survived, " + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}"
                                                      for c in NUMERIC) + " FROM clean, med),\n"
    "st AS (SELECT " + ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC)
    + " FROM imp WHERE Survived IS NOT NULL)\n"
    "SELECT PassengerId, " + ", ".join(
        f"({c} - a_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}" for c in NUMERIC)
    + " FROM imp, st")


PORTS = ["C", "Q", "S"]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_manifest(spark, data_dir)
    imputed = preprocess.ModeImputer(inputCols=CATEGORICAL).fit(labelled(df)).transform(df)
    model = preprocess.OneHotIndicators(inputCols=["Embarked"]).fit(labelled(imputed))
    encoded = model.transform(imputed)
    cols = [F.col(f"Embarked_{p}") if f"Embarked_{p}" in encoded.columns else F.lit(0.0).alias(f"Embarked_{p}")
            for p in PORTS]
    return encoded.select(ID, *cols)


ONE_HOT_SQL = _with_clean(
    ", lab AS (SELECT * FROM clean WHERE Survived IS NOT NULL),\n"
    f"imp AS (SELECT PassengerId, Survived, coalesce(Embarked, {_mode_sql('Embarked', 'lab')}) AS Embarked FROM clean),\n"
    "voc AS (SELECT DISTINCT Embarked FROM imp WHERE Survived IS NOT NULL AND Embarked IS NOT NULL)\n"
    "SELECT PassengerId, " + ", ".join(
        f"CASE WHEN Embarked = '{p}' AND '{p}' IN (SELECT Embarked FROM voc) THEN 1.0 ELSE 0.0 END AS Embarked_{p}"
        for p in PORTS) + " FROM imp")


def passenger_preprocessor(numeric=NUMERIC, categorical=CATEGORICAL, drop_first: bool = True,
                           scale: bool = True) -> Pipeline:
    """Median impute and scale numbers; mode impute and one-hot encode categories."""
    stages = [preprocess.MedianImputer(inputCols=list(numeric))]
    if scale:
        stages.append(preprocess.PopulationScaler(inputCols=list(numeric)))
    if categorical:
        stages += [preprocess.ModeImputer(inputCols=list(categorical)),
                   preprocess.OneHotIndicators(inputCols=list(categorical), dropFirst=drop_first)]
    return Pipeline(stages=stages)


def processed_frame(df: DataFrame):
    """Fit the profiling job's preprocessing on all rows of ``df``; returns (frame, names)."""
    df = df.cache()
    model = passenger_preprocessor().fit(df)
    names = preprocess.feature_columns(model, NUMERIC)
    out = model.transform(df).select(ID, *[F.col(n).cast("double") for n in names], TARGET)
    return out, names


def processed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight scaled and encoded features plus the target; features and target written as CSV."""
    frame, names = processed_frame(clean_manifest(spark, data_dir))
    out = job_dir(spark, "processed_features")
    csv_sink(frame.select(ID, *names), f"{out}/features_csv")
    csv_sink(frame.select(ID, TARGET), f"{out}/target_csv")
    return frame


PROCESSED_FEATURES_SQL = _with_clean(
    f", med AS (SELECT {_MEDIANS_SQL} FROM clean),\n"
    "imp AS (SELECT PassengerId, Survived, " + ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}"
                                                      for c in NUMERIC)
    + f", coalesce(Sex, {_mode_sql('Sex', 'clean')}) AS Sex, coalesce(Embarked, {_mode_sql('Embarked', 'clean')}) AS Embarked"
    " FROM clean, med),\n"
    "st AS (SELECT " + ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC) + " FROM imp)\n"
    "SELECT PassengerId, " + ", ".join(
        f"({c} - a_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}" for c in NUMERIC)
    + ", CASE WHEN Sex = 'male' THEN 1.0 ELSE 0.0 END AS Sex_male,"
    " CASE WHEN Embarked = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q,"
    " CASE WHEN Embarked = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S, Survived"
    " FROM imp, st")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed feature names in vector order, plain and with branch prefixes."""
    df = clean_manifest(spark, data_dir)
    model = passenger_preprocessor().fit(df)
    names = preprocess.feature_columns(model, NUMERIC)
    rows = [(i, n, ("num__" if n in NUMERIC else "cat__") + n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position int, name string, prefixed_name string")


def validate_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, names = processed_frame(clean_manifest(spark, data_dir))
    return profile.validate_processed(frame, raw_manifest(spark, data_dir), ID, TARGET, names)


PROCESSED_SCHEMA = ("PassengerId bigint, Pclass double, Age double, SibSp double, Parch double, Fare double, "
                    "Sex_male double, Embarked_Q double, Embarked_S double, Survived bigint")


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed features and target as CSV and read them back with the declared schema."""
    frame, _ = processed_frame(clean_manifest(spark, data_dir))
    path = csv_sink(frame, f"{job_dir(spark, 'features_csv_export')}/processed_csv")
    return csv_scan(spark, path, schema=PROCESSED_SCHEMA)


# ---------------------------------------------------------------- whole jobs

def preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing cells and duplicates before and after preprocessing, as metric rows."""
    raw = raw_manifest(spark, data_dir)
    frame, names = processed_frame(cleaning.manifest_clean(raw))
    frame = frame.cache()
    checks = profile.validate_processed(frame, raw, ID, TARGET, names).collect()
    failed = [r["check_name"] for r in checks if not r["passed"]]
    if failed:
        raise RuntimeError(f"preprocessing checks failed: {failed}")
    out = job_dir(spark, "preprocessing_report")
    csv_sink(frame.select(ID, *names), f"{out}/features_csv")
    csv_sink(frame.select(ID, TARGET), f"{out}/target_csv")
    raw_missing = profile.missing_overall(raw).select(F.col("missing_cells").alias("missing_cells_raw"))
    dup_raw = profile.duplicate_count(raw, {"all": raw.columns}).select(
        F.col("duplicate_rows").alias("duplicate_rows_raw"), F.col("rows").alias("rows_raw"))
    proc_missing = profile.missing_overall(frame.select(*names)).select(
        F.col("missing_cells").alias("missing_cells_processed"))
    dups = profile.duplicate_count(frame, {"features": names, "with_target": names + [TARGET]})
    dup_p = dups.groupBy().pivot("column_set", ["features", "with_target"]).agg(F.first("duplicate_rows")) \
        .select(F.col("features").alias("duplicate_rows_processed"),
                F.col("with_target").alias("duplicate_rows_processed_with_target"))
    pos = labelled(frame).agg(F.count(F.lit(1)).alias("rows_processed_labelled"),
                              F.avg(F.col(TARGET).cast("double")).alias("positive_rate"))
    rows_p = frame.agg(F.count(F.lit(1)).alias("rows_processed"))
    wide = (dup_raw.crossJoin(raw_missing).crossJoin(rows_p).crossJoin(proc_missing).crossJoin(dup_p)
            .crossJoin(pos)
            .withColumn("columns_raw", F.lit(len(raw.columns)))
            .withColumn("columns_processed", F.lit(len(names))))
    metrics = ["rows_raw", "columns_raw", "missing_cells_raw", "duplicate_rows_raw", "rows_processed",
               "columns_processed", "missing_cells_processed", "duplicate_rows_processed",
               "duplicate_rows_processed_with_target", "positive_rate"]
    report = report_rows(wide, "report", "all", metrics).select("metric", "value")
    return write_table(report, f"{out}/report")


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance, survival rates, extreme groups, missing columns and outliers as report rows."""
    raw = raw_manifest(spark, data_dir)
    df = cleaning.manifest_clean(raw).cache()
    bal = explore.class_balance(df, TARGET)
    parts = [report_rows(bal, "class_balance", F.col(TARGET).cast("string"), ["n", "share"]),
             report_rows(bal.filter(F.col(TARGET) == 0).withColumn("imbalanced", F.col("imbalanced").cast("int")),
                         "class_balance", "all", ["ratio_neg_pos", "imbalanced"])]
    rates = explore.target_rate_by(df, TARGET, RATE_GROUPINGS, rate_name="survival_rate")
    item = F.concat_ws(",", F.when(F.col("Pclass").isNotNull(), F.concat(F.lit("Pclass="), F.col("Pclass"))),
                       F.when(F.col("Sex").isNotNull(), F.concat(F.lit("Sex="), F.col("Sex"))))
    parts.append(report_rows(rates, "rate", item, ["n", "survival_rate"]))
    ext = explore.extreme_groups(rates.filter(F.col("grouping") == "Pclass,Sex"), ["Pclass", "Sex"],
                                 "survival_rate")
    ext_item = F.concat(F.col("which"), F.lit("|Pclass="), F.col("Pclass"), F.lit(",Sex="), F.col("Sex"))
    parts.append(report_rows(ext, "extreme", ext_item, ["survival_rate"]))
    miss = profile.missing_report(raw, nonzero_only=True)
    parts.append(report_rows(miss, "missing", F.col("column_name"), ["missing_count", "missing_pct"]))
    out = explore.iqr_outlier_summary(df, ["Age", "Fare"], pct_over="present")
    parts.append(report_rows(out, "outliers", F.col("column_name"),
                             ["q1", "q3", "lower", "upper", "n_outliers", "pct_outliers"]))
    report = union_all(parts)
    return write_table(report, f"{job_dir(spark, 'eda_summary')}/report")


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = labelled(clean_manifest(spark, data_dir)).select(ID, TARGET)
    return splitting.stratified_split(df, ID, TARGET, 0.2, seed=SPLIT_SEED)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stratified_split(spark, data_dir).filter(F.col("split") == "train").drop("split")
    return splitting.stratified_kfold(train, ID, TARGET, k=5, seed=SPLIT_SEED)


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fold and class of the stratified folds, with a row for every pair."""
    counts = stratified_kfold(spark, data_dir).groupBy("fold", TARGET).agg(F.count("*").alias("n"))
    pairs = spark.range(10).select(F.expr("id div 2").cast("int").alias("fold"), (F.col("id") % 2).alias(TARGET))
    rows = pairs.join(counts, ["fold", TARGET], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # Ten rows reach these windows.
    fold_rows = F.sum("n").over(Window.partitionBy("fold"))
    overall = F.try_divide(F.sum("n").over(Window.partitionBy(TARGET)), F.sum("n").over(Window.partitionBy()))
    return rows.select("fold", TARGET, "n", fold_rows.alias("fold_rows"), F.try_divide("n", fold_rows).alias("share"),
                       overall.alias("overall_share"))
