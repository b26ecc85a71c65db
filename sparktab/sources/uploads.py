"""Parsing uploaded CSV files that arrive as one row per text line.

Each file's first line is its header; headers may differ in case, spacing and
column order.  Fields are split by a regular expression in the JVM (comma
separated, optionally double-quoted with doubled quotes inside), header
names are resolved once per file, and every data line is typed to the
declared schema or quarantined with a reason.  Nothing leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from sparktab.functions.scalar import decimal_number, strip_ws
from sparktab.sources.csv_io import NULL_TOKENS

# One field after a separating comma: a quoted field (quotes doubled inside) or unquoted text.
# The possessive repetition runs as a loop, so a field of any length needs no stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_fields(line: F.Column) -> F.Column:
    """Split one CSV line into its fields, unquoting quoted ones.  A trailing CR is dropped."""
    text = F.regexp_replace(line, "\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(x):
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substring(x, F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(raw, unquote)


def is_blank(line: F.Column) -> F.Column:
    return strip_ws(F.regexp_replace(line, "\r$", "")) == ""


def resolve_headers(lines: DataFrame, columns: Sequence[str], required: Sequence[str],
                    file_col: str = "file_id", line_col: str = "line", line_no: str = "line_no") -> DataFrame:
    """One row per file: field count and the 1-based position of each canonical column (0 if absent)."""
    headers = lines.filter(F.col(line_no) == 1).select(file_col, csv_fields(F.col(line_col)).alias("_h"))
    norm = F.transform("_h", lambda x: F.lower(strip_ws(x)))
    out = headers.select(file_col, F.size("_h").alias("n_fields"), norm.alias("_norm"))
    pos = {c: F.array_position("_norm", F.lit(c.lower())).cast("int") for c in columns}
    has_required = None
    for c in required:
        cond = pos[c] > 0
        has_required = cond if has_required is None else (has_required & cond)
    return out.select(file_col, "n_fields", *[pos[c].alias(f"_pos_{c}") for c in columns],
                      has_required.alias("has_required"))


def header_fields(lines: DataFrame, columns: Sequence[str], required: Sequence[str],
                  file_col: str = "file_id") -> DataFrame:
    """One row per file and header field with the canonical column it resolves to."""
    headers = lines.filter(F.col("line_no") == 1).select(file_col, csv_fields(F.col("line")).alias("_h"))
    fields = headers.select(file_col, F.posexplode("_h").alias("_p", "raw_name"))
    canon = None
    for c in columns:
        cond = F.lower(strip_ws("raw_name")) == c.lower()
        canon = F.when(cond, F.lit(c)) if canon is None else canon.when(cond, F.lit(c))
    resolved = resolve_headers(lines, columns, required, file_col).select(file_col, "has_required")
    return (fields.join(resolved, file_col)
            .select(file_col, (F.col("_p") + 1).cast("int").alias("field_position"), "raw_name",
                    canon.alias("column_name"), "has_required"))


def _null_tokens(v: F.Column) -> F.Column:
    return F.when(~v.isin(*NULL_TOKENS), v)


def parse_long(v: F.Column) -> F.Column:
    """Integers, also written as integral decimals (``22.0``); anything else NULL."""
    t = decimal_number(v)
    direct = t.try_cast("bigint")
    d = t.try_cast("double")
    integral = (F.abs(d) < 9.0e18) & (d == F.floor(d))
    return F.coalesce(direct, F.when(integral, d.cast("bigint")))


def parse_double(v: F.Column) -> F.Column:
    return decimal_number(v).try_cast("double")


def typed_value(v: F.Column, dtype: DataType) -> F.Column:
    v = _null_tokens(v)
    if isinstance(dtype, LongType):
        return parse_long(v)
    if isinstance(dtype, DoubleType):
        return parse_double(v)
    if isinstance(dtype, StringType):
        return v
    return strip_ws(v).try_cast(dtype)


def parse_uploads(lines: DataFrame, schema: dict[str, DataType], required: Sequence[str], key: str,
                  keep: Sequence[str] = ("file_id", "line_no", "received_at")) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines.

    A data line is quarantined when its field count differs from its header's
    or when its ``key`` cannot be read.  Typed rows carry a ``_has_<column>``
    flag per column telling whether the file's header had it.
    """
    columns = list(schema)
    headers = resolve_headers(lines, columns, required)
    data = (lines.filter((F.col("line_no") > 1) & ~is_blank(F.col("line")))
            .select(*keep, "line", csv_fields(F.col("line")).alias("_f")))
    joined = data.join(headers, "file_id", "left")
    values = {c: F.when(F.col(f"_pos_{c}") > 0, F.get(F.col("_f"), F.col(f"_pos_{c}") - 1)) for c in columns}
    typed = {c: typed_value(values[c], schema[c]) for c in columns}
    count_ok = F.col("n_fields").isNotNull() & (F.size("_f") == F.col("n_fields"))
    reason = (F.when(F.col("n_fields").isNull(), F.lit("no_header"))
              .when(~count_ok, F.lit("field_count"))
              .when(typed[key].isNull(), F.lit("no_" + key)))
    staged = joined.select(*keep, "line", *[typed[c].alias(c) for c in columns],
                           *[(F.col(f"_pos_{c}") > 0).alias(f"_has_{c}") for c in columns],
                           reason.alias("reason"))
    good = staged.filter(F.col("reason").isNull()).drop("reason", "line")
    bad = staged.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    return good, bad
