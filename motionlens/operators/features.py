"""Feature preparation as persistable ML stages: IQR fences and clipping, magnitudes, min-max scaling.

Fitting runs distributed aggregates and brings back only model-sized state (two fences per channel,
a minimum and maximum per feature). Transforming is one narrow projection of literal expressions,
so the same fitted stages serve batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.functions.vectors import clip, norm3
from motionlens.operators.quantiles import approx_quantiles, exact_quantiles
from motionlens.schema import CHANNELS, FEATURES, SCALED, SENSOR_AXES

IQR_WIDTH = 1.5


def iqr_fences(
    df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    method: str = "exact",
    relative_error: float = 0.01,
) -> dict[str, tuple[float, float, float, float]]:
    """Per channel (q1, q3, lo, hi) with lo = q1 - 1.5 IQR and hi = q3 + 1.5 IQR.

    `method` is 'exact' (interpolated quartiles) or 'approx' (quantile sketch with the given
    relative rank error).
    """
    if method == "exact":
        q = exact_quantiles(df, channels, [0.25, 0.75])
    elif method == "approx":
        q = approx_quantiles(df, channels, [0.25, 0.75], relative_error)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    out = {}
    for c in channels:
        q1, q3 = q[c]
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - IQR_WIDTH * iqr, q3 + IQR_WIDTH * iqr)
    return out


def fences_frame(spark, fences: dict) -> DataFrame:
    """Fences as a table: channel, q1, q3, lo, hi."""
    return spark.createDataFrame(
        [(c, *map(float, v)) for c, v in fences.items()], "channel string, q1 double, q3 double, lo double, hi double"
    )


class _HasChannels(Params):
    channels = Param(Params._dummy(), "channels", "columns to clip", typeConverter=TypeConverters.toListString)

    def getChannels(self) -> list[str]:
        return self.getOrDefault(self.channels)


class FenceClipper(Estimator, _HasChannels, DefaultParamsReadable, DefaultParamsWritable):
    """Learns IQR fences per channel; its model clips each channel to them without dropping rows."""

    method = Param(Params._dummy(), "method", "'exact' or 'approx' quartiles", typeConverter=TypeConverters.toString)
    relativeError = Param(Params._dummy(), "relativeError", "rank error of approx quartiles", typeConverter=TypeConverters.toFloat)

    def __init__(self, channels: Sequence[str] = CHANNELS, method: str = "exact", relativeError: float = 0.01):
        super().__init__()
        self._setDefault(channels=list(CHANNELS), method="exact", relativeError=0.01)
        self._set(channels=list(channels), method=method, relativeError=relativeError)

    def _fit(self, df: DataFrame) -> FenceClipperModel:
        fences = iqr_fences(df, self.getChannels(), self.getOrDefault(self.method), self.getOrDefault(self.relativeError))
        chans = self.getChannels()
        return FenceClipperModel(channels=chans, lower=[fences[c][2] for c in chans], upper=[fences[c][3] for c in chans])


class FenceClipperModel(Model, _HasChannels, DefaultParamsReadable, DefaultParamsWritable):
    """Clips each channel to [lower, upper]; a missing value stays missing."""

    lower = Param(Params._dummy(), "lower", "lower fence per channel", typeConverter=TypeConverters.toListFloat)
    upper = Param(Params._dummy(), "upper", "upper fence per channel", typeConverter=TypeConverters.toListFloat)

    def __init__(self, channels: Sequence[str] = (), lower: Sequence[float] = (), upper: Sequence[float] = ()):
        super().__init__()
        self._set(channels=list(channels), lower=[float(v) for v in lower], upper=[float(v) for v in upper])

    def fences(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.getChannels(), zip(self.getOrDefault(self.lower), self.getOrDefault(self.upper), strict=True), strict=True))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: clip(F.col(c), lo, hi) for c, (lo, hi) in self.fences().items()})


class SensorMagnitudes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds sqrt(x^2 + y^2 + z^2) of each three-axis sensor, from the (already clipped) axes."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({m: norm3(*[F.col(a) for a in axes]) for m, axes in SENSOR_AXES.items()})


class FeatureScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each feature's minimum and maximum; its model writes (v - min) / (max - min) as an array."""

    inputCols = Param(Params._dummy(), "inputCols", "features to scale", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "array of scaled features", typeConverter=TypeConverters.toString)

    def __init__(self, inputCols: Sequence[str] = FEATURES, outputCol: str = SCALED):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _fit(self, df: DataFrame) -> FeatureScalerModel:
        cols = self.getOrDefault(self.inputCols)
        row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
        return FeatureScalerModel(
            inputCols=cols,
            outputCol=self.getOrDefault(self.outputCol),
            mins=[float(row[f"lo{i}"]) for i in range(len(cols))],
            maxs=[float(row[f"hi{i}"]) for i in range(len(cols))],
        )


class FeatureScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max scaling to [0, 1]; a feature with max = min scales to 0.5."""

    inputCols = Param(Params._dummy(), "inputCols", "features to scale", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "array of scaled features", typeConverter=TypeConverters.toString)
    mins = Param(Params._dummy(), "mins", "minimum per feature", typeConverter=TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "maximum per feature", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = SCALED, mins: Sequence[float] = (), maxs: Sequence[float] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol, mins=[float(v) for v in mins], maxs=[float(v) for v in maxs])

    def ranges(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.mins), self.getOrDefault(self.maxs), strict=True))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault(self.outputCol), F.array(*[scale(F.col(c), lo, hi) for c, lo, hi in self.ranges()]))


def scale(col, lo: float, hi: float):
    """(v - lo) / (hi - lo), or 0.5 for a constant feature."""
    if hi == lo:
        return F.when(col.isNotNull(), F.lit(0.5))
    return (col - F.lit(lo)) / (F.lit(hi) - F.lit(lo))


def feature_pipeline(method: str = "exact", relative_error: float = 0.01) -> Pipeline:
    """Clip channels, add magnitudes, scale the sixteen features."""
    return Pipeline(stages=[FenceClipper(CHANNELS, method, relative_error), SensorMagnitudes(), FeatureScaler(FEATURES, SCALED)])


def pipeline_parts(model: PipelineModel) -> tuple[FenceClipperModel, FeatureScalerModel]:
    clipper = next(s for s in model.stages if isinstance(s, FenceClipperModel))
    scaler = next(s for s in model.stages if isinstance(s, FeatureScalerModel))
    return clipper, scaler
