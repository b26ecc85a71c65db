"""Jobs over uploaded passenger CSV files: header resolution, typed ingest and merging.

``manifest_lines`` holds the raw text lines of uploaded files; these jobs turn
them into typed manifest rows (quarantining lines that cannot be read) and
merge them into the manifest so each passenger has one current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType

from sparktab.operators import clean as cleaning
from sparktab.operators.merge import upsert_columns
from sparktab.session import job_dir
from sparktab.sources import uploads
from sparktab.sources.report import write_table
from sparktab.sources.tables import read_table

KEY = "PassengerId"
# The declared passenger schema, in table order.
MANIFEST_SCHEMA = {"PassengerId": LongType(), "Survived": LongType(), "Pclass": LongType(),
                   "Name": StringType(), "Sex": StringType(), "Age": DoubleType(), "SibSp": LongType(),
                   "Parch": LongType(), "Ticket": StringType(), "Fare": DoubleType(), "Cabin": StringType(),
                   "Embarked": StringType()}
REQUIRED = [c for c in MANIFEST_SCHEMA if c != "Survived"]
UPDATE_ORDER = ["received_at", "file_id", "line_no"]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_lines")


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and header field: its position, raw text and canonical column."""
    return uploads.header_fields(raw_lines(spark, data_dir), list(MANIFEST_SCHEMA), REQUIRED)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return uploads.parse_uploads(lines, MANIFEST_SCHEMA, REQUIRED, KEY)


def manifest_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable data line; rejected lines go to a quarantine table."""
    good, bad = parse_lines(raw_lines(spark, data_dir))
    folder = job_dir(spark, "manifest_csv_ingest")
    write_table(bad, f"{folder}/quarantine")
    typed = good.select("file_id", "line_no", "received_at", *MANIFEST_SCHEMA)
    return write_table(typed, f"{folder}/typed_rows")


def merge_uploads(base: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """One current row per passenger: later uploads win, absent columns keep earlier values."""
    return upsert_columns(cleaning.one_row_per_key(base.select(*MANIFEST_SCHEMA), KEY), typed_rows,
                          KEY, list(MANIFEST_SCHEMA), UPDATE_ORDER)


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest merged with every parsed upload, written as a table."""
    good, _ = parse_lines(raw_lines(spark, data_dir))
    merged = merge_uploads(read_table(spark, data_dir, "manifest"), good)
    return write_table(merged, f"{job_dir(spark, 'manifest_upsert')}/manifest")
