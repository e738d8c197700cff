"""Pipeline stages that carry a model's settings.

Medians, scales, class names, index ranges, window sizes and the rule that
averages an ensemble are parameters of these stages. They are stored with the
model, so a loaded model needs nothing else to score readings, and ``settings``
lists them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions import disease as dz
from limnos.functions.wqi import wqi

Setting = tuple[str, str, float]


class SettingsStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer whose keyword arguments are its stored parameters."""

    def __init__(self, **values):
        super().__init__()
        self._set(**{name: value for name, value in values.items() if value is not None})

    def value(self, param: Param, default=None):
        return self.getOrDefault(param) if self.isDefined(param) else default

    def settings(self) -> Iterator[Setting]:
        """(setting, name, value) of everything that scoring depends on."""
        yield from ()


def _strings(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toListString)


def _numbers(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toListFloat)


def _string(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toString)


class ModelInputs(SettingsStage):
    """The feature vector of a model: gaps take the stored medians, values are standardised where scales are stored.

    A gap without a median becomes NaN.
    """

    features = _strings("features", "input columns in model order")
    medians = _numbers("medians", "substitutes for missing inputs")
    means = _numbers("means", "training means")
    scales = _numbers("scales", "training standard deviations")
    outputCol = _string("outputCol", "vector column")
    suffix = _string("suffix", "what input columns are called besides the feature's name")

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.value(self.features)
        gaps = self.value(self.medians, [float("nan")] * len(names))
        suffix = self.value(self.suffix, "")
        inputs = [F.coalesce(F.col(c + suffix).cast("double"), F.lit(gap)) for c, gap in zip(names, gaps)]
        if self.isDefined(self.scales):
            stats = zip(inputs, self.value(self.means), self.value(self.scales))
            inputs = [(x - F.lit(mean)) / F.lit(scale) for x, mean, scale in stats]
        return df.withColumn(self.value(self.outputCol, "features"), array_to_vector(F.array(*inputs)))

    def settings(self) -> Iterator[Setting]:
        names = self.value(self.features)
        for i, name in enumerate(names):
            yield "feature", name, float(i)
        for setting, param in (("median", self.medians), ("mean", self.means), ("scale", self.scales)):
            yield from ((setting, name, value) for name, value in zip(names, self.value(param, [])))


class WaterQualityIndex(SettingsStage):
    """Adds the water quality index by the stored weights and ranges where a table lacks it."""

    sensors = _strings("sensors", "sensor columns")
    weights = _numbers("weights", "weight of each sensor")
    lows = _numbers("lows", "lower end of each ideal range")
    highs = _numbers("highs", "upper end of each ideal range")

    def _transform(self, df: DataFrame) -> DataFrame:
        if "wqi" in df.columns:
            return df
        ranges = zip(*(self.value(p) for p in (self.weights, self.lows, self.highs)))
        return df.withColumn("wqi", wqi(parameters=dict(zip(self.value(self.sensors), ranges))))

    def settings(self) -> Iterator[Setting]:
        for setting, param in (("weight", self.weights), ("low", self.lows), ("high", self.highs)):
            yield from ((setting, name, value) for name, value in zip(self.value(self.sensors), self.value(param)))


class DiseaseInputs(SettingsStage):
    """The disease model's inputs from sensor columns: gaps take the stored medians, the rest is derived.

    Inputs stand in columns with the suffix ``_in``, so a reading keeps its own
    values. Derived inputs that a training table already has are taken as they are.
    """

    sensors = _strings("sensors", "sensor columns")
    medians = _numbers("medians", "substitutes for missing sensor values")

    def _transform(self, df: DataFrame) -> DataFrame:
        filled = {c: F.coalesce(F.col(c), F.lit(m)) for c, m in zip(self.value(self.sensors), self.value(self.medians))}
        derived = {c: F.col(c) if c in df.columns else x for c, x in dz.engineered(**filled).items()}
        return df.withColumns({f"{c}_in": x for c, x in {**filled, **derived}.items()})

    def settings(self) -> Iterator[Setting]:
        yield from (("median", name, value) for name, value in zip(self.value(self.sensors), self.value(self.medians)))


class MemberMean(SettingsStage):
    """The weighted mean of a forest's class probabilities and those of one boosted model for each class.

    The boosted models' probabilities are scaled to add up to one; where all are
    0, each class gets the same.
    """

    members = _strings("members", "names of the members")
    weights = _numbers("weights", "their weights")
    forest = _string("forest", "probability column of the forest")
    boosted = _strings("boosted", "probability columns of the boosted models, by class")

    def _transform(self, df: DataFrame) -> DataFrame:
        one_of = F.array(*[vector_to_array(c)[1] for c in self.value(self.boosted)])
        total = F.aggregate(one_of, F.lit(0.0), lambda a, p: a + p)
        share = F.when(total > 0, F.transform(one_of, lambda p: p / total)).otherwise(
            F.array_repeat(F.lit(1.0 / len(self.value(self.boosted))), len(self.value(self.boosted)))
        )
        first, second = self.value(self.weights)
        out = df.withColumns({"forest_probs": vector_to_array(self.value(self.forest)), "boosted_probs": share})
        mean = F.zip_with("forest_probs", "boosted_probs", lambda a, b: a * F.lit(first) + b * F.lit(second))
        return out.withColumn("mean_probs", mean)

    def settings(self) -> Iterator[Setting]:
        yield from (("member", name, weight) for name, weight in zip(self.value(self.members), self.value(self.weights)))


class ClassNames(SettingsStage):
    """Decodes class probabilities: ``probs``, ``code`` of the highest (the first on ties), ``confidence``, ``name``, ``prob_map``."""

    names = _strings("names", "class names by code")
    probabilities = _string("probabilities", "column of class probabilities, a vector or an array")

    def _transform(self, df: DataFrame) -> DataFrame:
        column = self.value(self.probabilities, "probability")
        probs = F.col(column) if df.schema[column].dataType.typeName() == "array" else vector_to_array(column)
        names = F.array(*[F.lit(n) for n in self.value(self.names)])
        out = df.withColumn("probs", probs)
        out = out.withColumn("code", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))
        return out.withColumns(
            {
                "confidence": F.array_max("probs"),
                "name": F.element_at(names, F.col("code") + 1),
                "prob_map": F.map_from_arrays(names, "probs"),
            }
        )

    def settings(self) -> Iterator[Setting]:
        yield from (("class", name, float(code)) for code, name in enumerate(self.value(self.names)))


class HistoryLags(SettingsStage):
    """Spreads ``history``, the last readings with the oldest first, over one column for each place and sensor."""

    sensors = _strings("sensors", "sensor fields")
    lookback = Param(Params._dummy(), "lookback", "readings in a history", TypeConverters.toInt)

    def columns(self) -> list[str]:
        return [f"h{i}_{s}" for i in range(self.value(self.lookback)) for s in self.value(self.sensors)]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.col("history")[int(c[1 : c.index("_")])][c[c.index("_") + 1 :]] for c in self.columns()})

    def settings(self) -> Iterator[Setting]:
        yield "window", "lookback", float(self.value(self.lookback))


class ForecastSteps(SettingsStage):
    """Gathers the steps' predictions in ``forecast`` and drops what only the models needed."""

    steps = _strings("steps", "prediction columns, the nearest step first")
    scratch = _strings("scratch", "columns to drop")

    def _transform(self, df: DataFrame) -> DataFrame:
        steps = self.value(self.steps)
        return df.withColumn("forecast", F.array(*steps)).drop(*steps, *self.value(self.scratch))

    def settings(self) -> Iterator[Setting]:
        yield "window", "horizon", float(len(self.value(self.steps)))


def stored_settings(model: PipelineModel) -> list[Setting]:
    """All settings of a model's stages, each once."""
    return list(dict.fromkeys(s for stage in model.stages if isinstance(stage, SettingsStage) for s in stage.settings()))


def fitted_stages(model: PipelineModel) -> list:
    """The stages that were learned, such as a forest."""
    return [stage for stage in model.stages if not isinstance(stage, SettingsStage)]
