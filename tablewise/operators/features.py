"""Fitted feature transformers as ``pyspark.ml`` Estimator/Model pairs.

Fitting runs one aggregate job over the training rows and keeps only small state
(fill values, levels, minima and maxima) as JSON params. ``transform`` is a single
``select`` of native column expressions, so scoring stays inside whole-stage
codegen, and the models save and load with any ``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


class _JsonState(Params):
    """A JSON text param holding fitted state."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _get_state(self):
        return json.loads(self.getOrDefault(self.state))

    def _set_state(self, value) -> None:
        self._set(state=json.dumps(value))


class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to use", typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


# --- fill values ----------------------------------------------------------------


class FillValues(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Learn a fill value per column: 'mean', 'median' (interpolated) or 'mode'
    (most frequent, ties to the smallest). One aggregate job fits all columns."""

    strategy = Param(Params._dummy(), "strategy", "mean, median or mode", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, strategy="mean"):
        super().__init__()
        self._setDefault(strategy="mean")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FillValuesModel":
        cols = self.getInputCols()
        how = self.getOrDefault(self.strategy)
        if how == "mean":
            aggs = [F.avg(_c(c)).alias(c) for c in cols]
        elif how == "median":
            from tablewise.operators.quantiles import exact_quantiles

            med = exact_quantiles(df, cols, [0.5])
            model = FillValuesModel()
            model._set_state({c: med[c][0] for c in cols})
            return model
        elif how == "mode":
            aggs = [F.mode(_c(c), True).alias(c) for c in cols]
        else:
            raise ValueError(f"unknown strategy {how}")
        row = df.agg(*aggs).collect()[0] if cols else {}
        fills = {c: row[c] for c in cols}
        model = FillValuesModel()
        model._set_state(fills)
        return model


class FillValuesModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULLs with the fitted values; other columns pass through."""

    def fills(self) -> dict:
        return self._get_state()

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = {k: v for k, v in self.fills().items() if v is not None}
        out = []
        for f in df.schema.fields:
            if f.name in fills:
                out.append(F.coalesce(_c(f.name), F.lit(fills[f.name]).cast(f.dataType)).alias(f.name))
            else:
                out.append(_c(f.name))
        return df.select(out)


# --- one-hot --------------------------------------------------------------------


class OneHot(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """0/1 integer column ``<col>_<level>`` per sorted level of each text column.

    ``dropFirst`` leaves out the first level in binary order. A NULL or a level
    unseen at fit time gives all zeros. Levels of all columns come from one
    ``unpivot``/``distinct`` job; ``maxLevels`` refuses columns with too many.
    """

    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first level", typeConverter=TypeConverters.toBoolean)
    prefix = Param(Params._dummy(), "prefix", "prefix names with the column", typeConverter=TypeConverters.toBoolean)
    keepInput = Param(Params._dummy(), "keepInput", "keep the encoded columns", typeConverter=TypeConverters.toBoolean)
    maxLevels = Param(Params._dummy(), "maxLevels", "most levels per column", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, dropFirst=False, prefix=True, keepInput=False, maxLevels=1000):
        super().__init__()
        self._setDefault(dropFirst=False, prefix=True, keepInput=False, maxLevels=1000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OneHotModel":
        cols = self.getInputCols()
        cap = self.getOrDefault(self.maxLevels)
        levels: dict[str, list[str]] = {c: [] for c in cols}
        if cols:
            long = df.select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("k"), _c(c).cast("string").alias("v")) for c in cols])
                ).alias("e")
            ).select("e.k", "e.v").filter(F.col("v").isNotNull())
            counts = long.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()
            too_many = [r["k"] for r in counts if r["n"] > cap]
            if too_many:
                raise ValueError(f"more than {cap} levels in: {', '.join(sorted(too_many))}")
            for r in long.distinct().collect():
                levels[r["k"]].append(r["v"])
        state = {c: sorted(v) for c, v in levels.items()}
        model = OneHotModel()
        model._set_state(
            {
                "levels": state,
                "drop_first": self.getOrDefault(self.dropFirst),
                "prefix": self.getOrDefault(self.prefix),
                "keep": self.getOrDefault(self.keepInput),
            }
        )
        return model


class OneHotModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def output_columns(self) -> list[str]:
        st = self._get_state()
        names = []
        for c, lv in st["levels"].items():
            for v in lv[1:] if st["drop_first"] else lv:
                names.append(f"{c}_{v}" if st["prefix"] else v)
        return names

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._get_state()
        keep = [_c(f) for f in df.columns if st["keep"] or f not in st["levels"]]
        new = []
        for c, lv in st["levels"].items():
            for v in lv[1:] if st["drop_first"] else lv:
                name = f"{c}_{v}" if st["prefix"] else v
                new.append(F.coalesce((_c(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(name))
        return df.select(*keep, *new)


# --- sparse indicators for columns with any number of levels ---------------------


def telling_levels(df: DataFrame, cols: list[str], target: str, min_abs: float) -> dict[str, list[str]]:
    """Levels of each text column, but its first, whose 0/1 indicator has |r| >= ``min_abs`` with the target.

    An undefined r keeps the level. Levels are rows of one aggregate, so a column may have any number of
    them, and only those that are kept reach the driver.
    """
    if not cols:
        return {}
    y = _c(target).cast("double")
    n, sum_y, squares = df.agg(F.count(y), F.sum(y), F.sum(y * y)).first()
    long = df.where(y.isNotNull()).select(y.alias("y"), F.explode(F.array(*[F.struct(F.lit(c).alias("k"), _c(c).cast("string").alias("v")) for c in cols])).alias("e"))
    levels = long.where("e.v IS NOT NULL").groupBy("e.k", "e.v").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    spread = F.sqrt((n * F.col("n") - F.col("n") ** 2) * F.lit(max((n or 0) * (squares or 0.0) - (sum_y or 0.0) ** 2, 0.0)))
    r = F.try_divide(n * F.col("y") - F.col("n") * (sum_y or 0.0), F.nullif(spread, F.lit(0.0)))
    first = levels.groupBy("k").agg(F.min("v").alias("first"))
    kept = levels.join(F.broadcast(first), "k").where((F.col("v") != F.col("first")) & (F.coalesce(F.abs(r), F.lit(1.0)) >= min_abs))
    out: dict[str, list[str]] = {c: [] for c in cols}
    for row in kept.select("k", "v").toLocalIterator():
        out[row["k"]].append(row["v"])
    return {c: sorted(levels) for c, levels in out.items() if levels}


def indicator_stages(df: DataFrame, levels: dict[str, list[str]], numbers: list[str], output: str = "features") -> list:
    """Stages that put numbers and one 0/1 indicator per level into a sparse vector.

    A NULL or any other level gives zeros. Level names may hold any character but must not be empty.
    """
    if not levels:
        return [VectorAssembler(inputCols=numbers, outputCol=output, handleInvalid="keep")]
    index, shown = [f"{c}_index" for c in levels], [f"{c}_levels" for c in levels]
    numbered = [StringIndexerModel.from_labels(v, c, i, handleInvalid="keep") for i, (c, v) in zip(index, levels.items())]
    # Its sizes come from the labels, so no rows are read.
    encoder = OneHotEncoder(inputCols=index, outputCols=shown, dropLast=True).fit(PipelineModel(stages=numbered).transform(df.limit(0)))
    return [*numbered, encoder, VectorAssembler(inputCols=[*numbers, *shown], outputCol=output, handleInvalid="keep")]


def vector_names(stages: list) -> list[str]:
    """What each place of the vector made by ``indicator_stages`` stands for: a column, or ``column_level``."""
    assembler = next(s for s in stages if isinstance(s, VectorAssembler))
    numbered = {s.getInputCol(): s.labelsArray[0] for s in stages if isinstance(s, StringIndexerModel)}
    levels = {f"{c}_levels": [f"{c}_{v}" for v in labels] for c, labels in numbered.items()}
    return [name for c in assembler.getInputCols() for name in levels.get(c, [c])]


# --- scaling --------------------------------------------------------------------


class MinMaxColumns(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - min) / (max - min), not clipped; 0 when max = min; NULL stays NULL.

    ``suffix`` names the output ``<col><suffix>``; empty replaces the column.
    """

    suffix = Param(Params._dummy(), "suffix", "output name suffix", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, suffix=""):
        super().__init__()
        self._setDefault(suffix="")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MinMaxColumnsModel":
        cols = self.getInputCols()
        row = df.agg(
            *[F.min(_c(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
            *[F.max(_c(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)],
        ).collect()[0]
        model = MinMaxColumnsModel()
        model._set_state(
            {
                "bounds": {c: [row[f"lo{i}"], row[f"hi{i}"]] for i, c in enumerate(cols)},
                "suffix": self.getOrDefault(self.suffix),
            }
        )
        return model


class MinMaxColumnsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._get_state()
        sfx = st["suffix"]
        scaled = {}
        for c, (lo, hi) in st["bounds"].items():
            x = _c(c).cast("double")
            if lo is None or hi is None or hi == lo:
                e = F.when(x.isNotNull(), F.lit(0.0))
            else:
                e = (x - F.lit(lo)) / F.lit(hi - lo)
            scaled[c + sfx] = e.alias(c + sfx)
        cols = [scaled.pop(f) if f in scaled else _c(f) for f in df.columns]
        return df.select(*cols, *scaled.values())


class StandardColumns(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation; 0 when the deviation is 0; NULL stays NULL."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardColumnsModel":
        cols = self.getInputCols()
        row = df.agg(
            *[F.avg(_c(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(_c(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        ).collect()[0]
        model = StandardColumnsModel()
        model._set_state({c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(cols)})
        return model


class StandardColumnsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._get_state()
        out = []
        for f in df.columns:
            if f in st:
                m, s = st[f]
                x = _c(f).cast("double")
                e = F.when(x.isNotNull(), F.lit(0.0)) if not s else (x - F.lit(m)) / F.lit(s)
                out.append(e.alias(f))
            else:
                out.append(_c(f))
        return df.select(out)


# --- column selection ------------------------------------------------------------


class DropColumnsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """Drop a fitted list of columns (absent ones are ignored)."""

    def dropped(self) -> list[str]:
        return self._get_state()

    def _transform(self, df: DataFrame) -> DataFrame:
        gone = set(self.dropped())
        return df.select([_c(c) for c in df.columns if c not in gone])


def _drop_model(cols: list[str]) -> DropColumnsModel:
    m = DropColumnsModel()
    m._set_state(sorted(cols))
    return m


class SparseColumnDropper(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Drop columns whose missing share is above ``maxMissingShare`` (missing = NULL)."""

    maxMissingShare = Param(Params._dummy(), "maxMissingShare", "largest kept share", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, maxMissingShare=0.5):
        super().__init__()
        self._setDefault(maxMissingShare=0.5)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> DropColumnsModel:
        cols = self.getInputCols()
        row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(_c(c)).alias(f"c{i}") for i, c in enumerate(cols)]).collect()[0]
        n = row["__n"] or 1
        limit = self.getOrDefault(self.maxMissingShare)
        return _drop_model([c for i, c in enumerate(cols) if (n - row[f"c{i}"]) / n > limit])


class CorrelationSelector(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Drop columns whose abs Pearson r with the target is below ``minAbs``; an
    undefined r (constant column) keeps the column."""

    target = Param(Params._dummy(), "target", "target column", typeConverter=TypeConverters.toString)
    minAbs = Param(Params._dummy(), "minAbs", "smallest kept abs r", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, target=None, minAbs=0.2):
        super().__init__()
        self._setDefault(minAbs=0.2)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> DropColumnsModel:
        from tablewise.operators.profile import target_correlations

        t = self.getOrDefault(self.target)
        lim = self.getOrDefault(self.minAbs)
        rows = target_correlations(df, self.getInputCols(), t).collect()
        return _drop_model([r["column_name"] for r in rows if r["r"] is not None and abs(r["r"]) < lim])


# --- stateless helpers ------------------------------------------------------------


class CastColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable, _JsonState):
    """Cast named columns to a type (e.g. indicator booleans to int)."""

    def __init__(self, mapping: dict | None = None):
        super().__init__()
        if mapping is not None:
            self._set_state(mapping)

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self._get_state()
        return df.select([_c(c).cast(m[c]).alias(c) if c in m else _c(c) for c in df.columns])


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
