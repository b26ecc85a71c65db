"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Reference a column whose name may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnOrName, dtype: DataType) -> Column:
    """NULL, or NaN for a floating column."""
    c = col(c)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def decimal_number(c) -> F.Column:
    """Text without surrounding white space if it is a decimal number, else NULL (``5f`` and ``0x1p3`` are not)."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text)


def collapse_ws(c: ColumnOrName) -> Column:
    """Strip outer white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def normalize_text(c: ColumnOrName, lower: bool = True) -> Column:
    """Cast to string, strip white space and optionally lower-case."""
    out = strip_ws(col(c).cast("string"))
    return F.lower(out) if lower else out


# Pattern of a title inside "Surname, Title. Given names".
TITLE_PATTERN = r",\s*([^\.]+)\."


def extract_title(name: ColumnOrName) -> Column:
    """First ``, Title.`` match, stripped; 'Unknown' when absent."""
    name = col(name)
    matched = F.regexp_extract(name, TITLE_PATTERN, 0)
    title = strip_ws(F.regexp_extract(name, TITLE_PATTERN, 1))
    return F.when(name.isNull() | (matched == ""), F.lit("Unknown")).otherwise(title)


# Title spellings folded into the common forms, then the rare honorifics.
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
RARE_TITLES = ["Lady", "Countess", "Capt", "Col", "Don", "Dr", "Major", "Rev", "Sir",
               "Jonkheer", "Dona"]


def group_titles(title: ColumnOrName) -> Column:
    """Exact, case-sensitive grouping of titles; others stay as written."""
    title = col(title)
    expr = F.when(title.isin(*RARE_TITLES), F.lit("Rare"))
    for raw, common in TITLE_SYNONYMS.items():
        expr = expr.when(title == raw, F.lit(common))
    return expr.otherwise(title)


def family_size(sibsp: ColumnOrName, parch: ColumnOrName, absent_as_zero: bool = False) -> Column:
    """SibSp + Parch + 1; a NULL part propagates unless ``absent_as_zero``."""
    s, p = col(sibsp), col(parch)
    if absent_as_zero:
        s, p = F.coalesce(s, F.lit(0)), F.coalesce(p, F.lit(0))
    return (s + p + F.lit(1)).cast("bigint")


def is_alone(size: ColumnOrName) -> Column:
    return F.when(col(size) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def utc_day(time: str) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def log1p_target(c: ColumnOrName) -> Column:
    """ln(1 + y); NULL for NULL, NaN or y <= -1."""
    v = nan_to_null(c)
    return F.when(v > -1, F.log1p(v))


def seeded_hash(seed: int | str, *cols: ColumnOrName) -> Column:
    """A portable 60-bit hash of ``seed:value``: the first 15 hex digits of md5.

    It depends only on the values, never on partitioning or task order, so a
    split or sample drawn with it is reproducible on any cluster layout.
    """
    parts = [F.lit(str(seed))] + [col(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


HASH_BITS = 60


def _horner(x: Column, coefs: list[float]) -> Column:
    """coefs[0] + coefs[1] x + ... evaluated by Horner's rule."""
    return reduce(lambda acc, a: acc * x + F.lit(a), reversed(coefs[:-1]), F.lit(coefs[-1]))


# Coefficients of Wichura's algorithm AS 241 (PPND16), Applied Statistics 37 (1988),
# in ascending powers: central region (A/B), intermediate tail (C/D), far tail (E/F).
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
            1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
            3.3430575583588128105e+4, 2.5090809287301226727e+3]
_AS241_B = [1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
            2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
            5.2264952788528545610e+3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def normal_quantile(p: ColumnOrName) -> Column:
    """Standard normal quantile of ``p`` in (0, 1) as a native expression."""
    p = col(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(r_central, _AS241_A) / _horner(r_central, _AS241_B)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _horner(r - F.lit(1.6), _AS241_C) / _horner(r - F.lit(1.6), _AS241_D)
    far = _horner(r - F.lit(5.0), _AS241_E) / _horner(r - F.lit(5.0), _AS241_F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when(p.isNull() | (p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed_tail))


def equal_width_bin(x: ColumnOrName, lo: ColumnOrName, width: ColumnOrName, bins: int) -> Column:
    """Bin index b in 0..bins-1 with lo + b w <= x < lo + (b + 1) w; the top edge
    goes to the last bin.  The first guess is corrected by one step so that the
    result follows the edge definition exactly in floating point."""
    x, lo, width = col(x), col(lo), col(width)
    guess = F.floor((x - lo) / width)
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + guess * width
    upper_edge = lo + (guess + 1) * width
    fixed = (F.when((x < lower_edge) & (guess > 0), guess - 1)
             .when((x >= upper_edge) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    return fixed.cast("int")


def safe_ratio(num: ColumnOrName, den: ColumnOrName, zero_value: float | None = 0.0) -> Column:
    """num / den, or ``zero_value`` when the denominator is 0 or NULL."""
    num, den = col(num), col(den)
    out = F.try_divide(num.cast("double"), den.cast("double"))
    if zero_value is None:
        return F.when(den != 0, out)
    return F.when((den != 0) & den.isNotNull(), out).otherwise(F.lit(zero_value))
