"""Feature preprocessing for the load classifier as ``pyspark.ml`` stages.

The fitted statistics come from DataFrame aggregates; applying them is plain column arithmetic,
so fitted pipelines run inside Spark's generated code and save and load with the pipeline.

* ``ModeImputer``      -- fills categorical nulls with the most frequent value (ties: smallest).
* ``MeanImputer``      -- fills numeric nulls with the mean of the present values.
* ``RobustScaler``     -- (x - median) / (q3 - q1), exact interpolated percentiles by default.
* ``PopStdScaler``     -- x / population standard deviation, without centring.

Exact percentiles count the rows of each distinct value first and then sum these counts in value
order, so a value that very many rows share costs one row; the approximate mode uses ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.sequence import group_scans, sequence
from fleetspark.session import checkpoint

CATEGORY_PREFIX = "v:"
QUARTILES = [0.25, 0.5, 0.75]


# ---------------------------------------------------------------- fitted statistics

def fit_modes(df: DataFrame, cols: list[str]) -> list[tuple[str, str | None, int]]:
    """(feature, most frequent non-null value, null count) per column."""
    out = []
    for c in cols:
        counts = df.groupBy(F.col(c).alias("v")).agg(F.count("*").alias("n"))
        n_null = counts.filter(F.col("v").isNull()).agg(F.sum("n")).first()[0] or 0
        top = (counts.filter(F.col("v").isNotNull())
               .orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).collect())
        out.append((c, top[0]["v"] if top else None, int(n_null)))
    return out


def fit_means(df: DataFrame, cols: list[str]) -> list[tuple[str, float | None, int]]:
    """(feature, mean of non-null values, null count) per column, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")), F.count_if(F.col(c).isNull())]
    row = df.agg(*aggs).first()
    return [(c, row[2 * i], int(row[2 * i + 1])) for i, c in enumerate(cols)]


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.select(F.expr(f"stack({len(cols)}, {pairs}) AS (feature, value)"))


def fit_quantiles_exact(df: DataFrame, cols: list[str], probs=QUARTILES) -> dict[str, list]:
    """Percentiles interpolating linearly between sorted values at p * (n - 1), per column.

    Null values are not counted (callers impute first)."""
    values = checkpoint(_stack(df, cols).filter(F.col("value").isNotNull())
                        .groupBy("feature", "value").agg(F.count("*").alias("n")))
    seq = sequence(values, ["feature"], [F.col("value").asc()])
    upto = group_scans(seq, seq.df, [(F.col("n"), "upto", "sum", False)])
    counts = {r["feature"]: r["n"] for r in
              values.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    wanted = []
    for c in cols:
        n = counts.get(c, 0)
        for p in probs:
            if n:
                h = p * (n - 1)
                wanted += [(c, math.floor(h)), (c, math.ceil(h))]
    spark = df.sparkSession
    if not wanted:
        return {c: [None] * len(probs) for c in cols}
    picks = spark.createDataFrame(wanted, "feature string, pos long").distinct()
    got = {(r["feature"], r["pos"]): r["value"] for r in
           upto.join(F.broadcast(picks), "feature")
           .filter((F.col("pos") < F.col("upto")) & (F.col("pos") >= F.col("upto") - F.col("n")))
           .select("feature", "pos", "value").collect()}
    out = {}
    for c in cols:
        n = counts.get(c, 0)
        vals = []
        for p in probs:
            if not n:
                vals.append(None)
                continue
            h = p * (n - 1)
            lo, hi = got[(c, math.floor(h))], got[(c, math.ceil(h))]
            vals.append(lo + (h - math.floor(h)) * (hi - lo))
        out[c] = vals
    return out


def fit_quantiles_approx(df: DataFrame, cols: list[str], probs=QUARTILES,
                         accuracy: int = 10000) -> dict[str, list]:
    """Percentiles from ``percentile_approx`` (rank error about 1 / accuracy of n)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy)
                   for c in cols]).first()
    return {c: (list(row[i]) if row[i] is not None else [None] * len(probs))
            for i, c in enumerate(cols)}


def fit_pop_std(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.stddev_pop(F.col(c).cast("double")) for c in cols]).first()
    return {c: row[i] for i, c in enumerate(cols)}


def scale_or_one(v):
    return 1.0 if v is None or v == 0 else float(v)


# ---------------------------------------------------------------- pipeline stages

class _Fitted(Params):
    values = Param(Params._dummy(), "values", "fitted value per input column",
                   typeConverter=TypeConverters.toList)
    offsets = Param(Params._dummy(), "offsets", "fitted offset per input column",
                    typeConverter=TypeConverters.toList)


class ModeImputerModel(Model, HasInputCols, HasOutputCols, _Fitted, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Fills nulls with the fitted mode and prefixes values so that every category, the empty
    string included, is a valid non-empty label for indexing."""

    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                           values=values).items() if v is not None})

    def _transform(self, df):
        for c, o, v in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault("values")):
            df = df.withColumn(o, F.concat(F.lit(CATEGORY_PREFIX), F.coalesce(F.col(c), F.lit(v))))
        return df


class ModeImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                  DefaultParamsWritable):
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items()
                     if v is not None})

    def _fit(self, df):
        modes = fit_modes(df, self.getInputCols())
        return ModeImputerModel(self.getInputCols(), self.getOutputCols(),
                                [m[1] if m[1] is not None else "" for m in modes])


class MeanImputerModel(Model, HasInputCols, HasOutputCols, _Fitted, DefaultParamsReadable,
                       DefaultParamsWritable):
    def __init__(self, inputCols=None, outputCols=None, values=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                           values=values).items() if v is not None})

    def _transform(self, df):
        for c, o, v in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault("values")):
            df = df.withColumn(o, F.coalesce(F.col(c).cast("double"), F.lit(float(v))))
        return df


class MeanImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                  DefaultParamsWritable):
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items()
                     if v is not None})

    def _fit(self, df):
        means = fit_means(df, self.getInputCols())
        return MeanImputerModel(self.getInputCols(), self.getOutputCols(),
                                [m[1] if m[1] is not None else 0.0 for m in means])


class ShiftScaleModel(Model, HasInputCols, HasOutputCols, _Fitted, DefaultParamsReadable,
                      DefaultParamsWritable):
    """(x - offset) / scale per column."""

    def __init__(self, inputCols=None, outputCols=None, values=None, offsets=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols,
                                           values=values, offsets=offsets).items()
                     if v is not None})

    def _transform(self, df):
        for c, o, s, m in zip(self.getInputCols(), self.getOutputCols(),
                              self.getOrDefault("values"), self.getOrDefault("offsets")):
            df = df.withColumn(o, (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s)))
        return df


class RobustScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                   DefaultParamsWritable):
    approximate = Param(Params._dummy(), "approximate", "use percentile_approx",
                        typeConverter=TypeConverters.toBoolean)

    def __init__(self, inputCols=None, outputCols=None, approximate=False):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items()
                     if v is not None})
        self._set(approximate=approximate)

    def _fit(self, df):
        cols = self.getInputCols()
        q = (fit_quantiles_approx if self.getOrDefault("approximate") else fit_quantiles_exact)(
            df, cols)
        scales = [scale_or_one(None if q[c][0] is None else q[c][2] - q[c][0]) for c in cols]
        medians = [q[c][1] if q[c][1] is not None else 0.0 for c in cols]
        return ShiftScaleModel(cols, self.getOutputCols(), scales, medians)


class PopStdScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable,
                   DefaultParamsWritable):
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items()
                     if v is not None})

    def _fit(self, df):
        cols = self.getInputCols()
        std = fit_pop_std(df, cols)
        return ShiftScaleModel(cols, self.getOutputCols(), [scale_or_one(std[c]) for c in cols],
                               [0.0] * len(cols))
