"""Z-score anomaly detector: flags a row if any feature deviates too far from its mean."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, finite_or_null
from drivegauge.functions.reshape import explode_rows
from drivegauge.operators.binning import SERIES, VALUE, unpivot_values
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.schema import get_existing_columns
from drivegauge.sources import models
from drivegauge.sources.tables import create_local_dataframe

_BASELINE_SCHEMA = "feature string, value_count bigint, mean double, std double"


class Baseline(NamedTuple):
    """Summary statistics for a feature's non-null values.

    ``std`` is None if there are fewer than two distinct values.
    """

    value_count: int
    mean: float | None
    std: float | None


@dataclass(frozen=True)
class ZScoreModel:
    """Fitted z-score model. Baselines are inlined as literals, so scoring is only a projection."""

    baselines: Mapping[str, Baseline]
    threshold: float

    def zscores(self, df: DataFrame) -> dict[str, Column]:
        """Return a signed z-score expression for each fitted feature present in ``df``."""
        return {
            name: (F.col(name) - F.lit(self.baselines[name].mean))
            / F.lit(self.baselines[name].std)
            for name in get_existing_columns(df, self.baselines)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``mz_max_zscore`` (the row's largest absolute z-score) and the ``mz_anomaly`` flag."""
        return df.withColumn(
            "mz_max_zscore", max_abs_zscore(self.zscores(df).values())
        ).withColumn("mz_anomaly", exceeds("mz_max_zscore", self.threshold))

    def drift(self, df: DataFrame) -> DataFrame:
        """Measure each feature's drift from its baseline to help decide when to refit.

        Without drift, ``mean_zscore`` is near 0 and ``std_zscore`` is near 1.
        ``flagged_rows`` counts the rows where the feature's absolute z-score exceeds the threshold.
        """
        zscores_df = df.select(
            explode_rows(["feature", "zscore"], self.zscores(df).items())
        )
        return zscores_df.groupBy("feature").agg(
            F.count("zscore").alias("value_count"),
            F.avg("zscore").alias("mean_zscore"),
            F.stddev_samp("zscore").alias("std_zscore"),
            F.count_if(F.abs("zscore") > self.threshold).alias("flagged_rows"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        rows = [(name, *baseline) for name, baseline in self.baselines.items()]
        models.save(
            create_local_dataframe(spark, rows, _BASELINE_SCHEMA),
            {"threshold": self.threshold},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZScoreModel":
        """Load a saved model. Raises ``NotFittedError`` if none exists at ``path``."""
        baselines_df, settings = models.load(spark, path)
        baselines = {name: Baseline(*stats) for name, *stats in baselines_df.collect()}
        return cls(baselines, settings["threshold"])


@dataclass(frozen=True)
class ZScoreDetector:
    """Estimator for ``ZScoreModel``. Missing features are skipped and nulls are never imputed."""

    features: Sequence[str] = DETECTOR_FEATURES
    threshold: float = 3.0

    def fit(self, df: DataFrame) -> ZScoreModel:
        """Compute each feature's mean and sample standard deviation in a single pass."""
        features = get_existing_columns(df, self.features)
        if not features:
            raise ValueError(
                f"The table has none of the features {list(self.features)}"
            )
        # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
        std = F.when(F.min(VALUE) < F.max(VALUE), F.nullifzero(F.stddev_samp(VALUE)))
        # Unpivot first: one aggregate per feature would be too wide for Spark's code generation.
        stats_df = (
            unpivot_values(df, features)
            .groupBy(SERIES)
            .agg(F.count(VALUE), finite_or_null(F.avg(VALUE)), finite_or_null(std))
        )
        baselines = dict.fromkeys(features, Baseline(0, None, None))
        baselines |= {
            features[index]: Baseline(*stats) for index, *stats in stats_df.collect()
        }
        return ZScoreModel(baselines, self.threshold)

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit on ``df`` and score it. The input is read twice, so materialize it first."""
        return self.fit(df).transform(df)


def max_abs_zscore(zscores: Iterable[Column]) -> Column:
    """Return the largest absolute non-null z-score, or null if there is none."""
    return F.array_max(F.array(*map(F.abs, zscores))).cast("double")
