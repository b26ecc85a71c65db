"""Preprocessing stages fitted on training rows and applied unchanged elsewhere.

Each stage is a ``pyspark.ml`` Estimator whose ``fit`` runs one aggregation
over the fitting rows (medians, modes, means and deviations, vocabularies)
and whose Model applies the fitted values as native column expressions.
Fitted values are stored as a JSON Param, so the stages save and reload with
``Pipeline``/``PipelineModel`` persistence.

Spark's own ``Imputer`` and ``StandardScaler`` compute different values
(approximate medians, sample deviation, no centring), which is why these are
written here; one-hot and ordinal vocabularies are sorted by code point.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.scalar import (extract_title, family_size, group_titles, is_alone,
                                       nan_to_null, quoted)
from sparktab.operators.quantiles import medians


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON text",
                  typeConverter=TypeConverters.toString)

    def _stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


class _FittedModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)


def _numeric(c: str) -> F.Column:
    return nan_to_null(quoted(c).cast("double"))


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows ``_rows`` of each distinct value; column i's values stand in ``_v<i>``, the others being NULL."""
    values = df.select(*[quoted(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    names = [F.col(v) for v in values.columns]
    return values.groupingSets([[name] for name in names], *names).agg(F.count(F.lit(1)).alias("_rows"))


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills gaps (NULL or NaN) with the median of the fitting rows (linear interpolation)."""

    relativeError = Param(Params._dummy(), "relativeError",
                          "0 for exact medians; > 0 for approximate ones on very large inputs",
                          typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, relativeError=0.0):
        super().__init__()
        self._setDefault(relativeError=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        found = medians(df, cols, _numeric, self.getOrDefault(self.relativeError))
        return MedianImputerModel(inputCols=cols, stats=json.dumps(found))


class MedianImputerModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        med = self._stats()
        return df.withColumns({c: F.coalesce(_numeric(c), F.lit(med[c]).cast("double"))
                               for c in self.getInputCols()})


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs with the most frequent value of the fitting rows; ties go to the smallest."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        # The most frequent value sorts first, then the smallest; other columns' rows have no order.
        row = _value_counts(df, cols).agg(*[
            F.min_by(f"_v{i}", F.when(F.col(f"_v{i}").isNotNull(), F.struct(-F.col("_rows"), F.col(f"_v{i}"))))
            .alias(f"_v{i}") for i in range(len(cols))]).first()
        return ModeImputerModel(inputCols=cols, stats=json.dumps({c: row[i] for i, c in enumerate(cols)}))


class ModeImputerModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        mode = self._stats()
        types = {f.name: f.dataType for f in df.schema.fields}
        return df.withColumns({c: F.coalesce(quoted(c), F.lit(mode[c]).cast(types[c]))
                               for c in self.getInputCols()})


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population std of the fitting rows; a zero std counts as 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.avg(_numeric(c)).alias(f"m{i}"), F.stddev_pop(_numeric(c)).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        stats = {c: {"mean": row[f"m{i}"], "std": row[f"s{i}"]} for i, c in enumerate(cols)}
        return PopulationScalerModel(inputCols=cols, stats=json.dumps(stats))


class PopulationScalerModel(_FittedModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._stats()
        out = {}
        for c in self.getInputCols():
            mean, std = st[c]["mean"], st[c]["std"]
            scale = 1.0 if not std else std
            out[c] = (_numeric(c) - F.lit(mean if mean is not None else 0.0)) / F.lit(scale)
        return df.withColumns(out)


def _sorted_vocabularies(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-NULL values of each column.

    They are found on the executors.  The driver holds the result, which is the fitted model.
    """
    rows = _value_counts(df, cols).drop("_rows").collect()
    return {c: sorted(row[i] for row in rows if row[i] is not None) for i, c in enumerate(cols)}


class OneHotIndicators(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 double column per sorted training category (unseen values give all zeros).

    ``dropFirst`` leaves out the first sorted category.  Output columns are
    named ``column_value`` and replace the input column.  For columns of very many
    values see :func:`sparse_indicators`.
    """

    dropFirst = Param(Params._dummy(), "dropFirst", "omit the first sorted category",
                      typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, dropFirst=False):
        super().__init__()
        self._setDefault(dropFirst=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneHotIndicatorsModel":
        vocab = _sorted_vocabularies(df, self.getInputCols())
        return OneHotIndicatorsModel(inputCols=self.getInputCols(), stats=json.dumps(
            {"vocab": vocab, "drop_first": self.getOrDefault(self.dropFirst)}))


class OneHotIndicatorsModel(_FittedModel):
    def _indicators(self) -> dict[str, tuple[str, object]]:
        """Input column and category of each output column.

        Spark's column names ignore case, so a name that repeats an earlier one
        but for case gets a number.
        """
        st = self._stats()
        out, taken = {}, set()
        for c in self.getInputCols():
            for v in st["vocab"][c][1:] if st["drop_first"] else st["vocab"][c]:
                name, n = f"{c}_{v}", 1
                while name.lower() in taken:
                    n += 1
                    name = f"{c}_{v}_{n}"
                taken.add(name.lower())
                out[name] = (c, v)
        return out

    def output_names(self) -> list[str]:
        return list(self._indicators())

    def _transform(self, df: DataFrame) -> DataFrame:
        new = {name: F.when(quoted(c) == F.lit(v), 1.0).otherwise(0.0) for name, (c, v) in self._indicators().items()}
        return df.withColumns(new).drop(*self.getInputCols())


class OrdinalCodes(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Position in the sorted training vocabulary as a double; unseen values give -1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OrdinalCodesModel":
        vocab = _sorted_vocabularies(df, self.getInputCols())
        return OrdinalCodesModel(inputCols=self.getInputCols(), stats=json.dumps({"vocab": vocab}))


class OrdinalCodesModel(_FittedModel):
    # Built at the first transform: handing a long vocabulary to the JVM takes a while.
    _indexer = None

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = self._stats()["vocab"]
        codes = {c: F.lit(-1.0) for c in self.getInputCols()}
        known = [c for c in codes if vocab[c]]
        if not known:
            return df.withColumns(codes)
        texts, places = [f"_text{i}" for i in range(len(known))], [f"_place{i}" for i in range(len(known))]
        if self._indexer is None:
            self._indexer = StringIndexerModel.from_arrays_of_labels(
                [[str(v) for v in vocab[c]] for c in known], inputCols=texts, outputCols=places, handleInvalid="keep")
        for c, place in zip(known, places):
            # Unseen values and NULL come after the last known one.
            codes[c] = F.when(F.col(place) < len(vocab[c]), F.col(place)).otherwise(-1.0)
        placed = self._indexer.transform(df.withColumns({t: quoted(c).cast("string") for t, c in zip(texts, known)}))
        return placed.withColumns(codes).drop(*texts, *places)


def sparse_indicators(columns: Sequence[str], suffix: str = "_values") -> list:
    """Stages that add, for each text column, a sparse vector with one place for each fitted value.

    Unseen values give all zeros.  The number of values has no limit but the driver's memory.
    """
    texts, places = [f"{c}_text" for c in columns], [f"{c}_place" for c in columns]
    # The encoder refuses empty names, so each value gets a character in front.
    named = ", ".join(f"concat('=', `{c}`) AS `{t}`" for c, t in zip(columns, texts))
    # The indexer puts unseen values last, and the encoder drops the last place.
    return [SQLTransformer(statement=f"SELECT *, {named} FROM __THIS__"),
            StringIndexer(inputCols=texts, outputCols=places, handleInvalid="keep",
                          stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=places, outputCols=[f"{c}{suffix}" for c in columns], dropLast=True)]


class PassengerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stateless stage: title group, family size and alone flag; drops name, ticket, cabin."""

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns({
            "Title": group_titles(extract_title("Name")),
            "FamilySize": family_size("SibSp", "Parch"),
        })
        out = out.withColumn("IsAlone", is_alone("FamilySize"))
        return out.drop(*[c for c in ("Name", "Ticket", "Cabin", "age_invalid") if c in out.columns])


def feature_columns(pipeline_model, numeric: Sequence[str]) -> list[str]:
    """Output feature names of a fitted preprocessing pipeline, in vector order."""
    names = list(numeric)
    for stage in pipeline_model.stages:
        if isinstance(stage, OneHotIndicatorsModel):
            names += stage.output_names()
        elif isinstance(stage, OrdinalCodesModel):
            names += [c for c in stage.getInputCols() if c not in names]
    return names
