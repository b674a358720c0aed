"""Combined isolation forest and z-score anomaly detection, with summary reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.functions.numeric import rounded_percent
from drivegauge.functions.reshape import explode_rows
from drivegauge.operators.features import DETECTOR_FEATURES
from drivegauge.operators.forest import (
    Forest,
    ForestModel,
    IsolationForest,
    TooFewRowsError,
)
from drivegauge.operators.root_cause import LABEL_COLUMN, is_slow_write
from drivegauge.operators.zscore import ZScoreDetector, ZScoreModel
from drivegauge.schema import ROW_ID, column, get_existing_columns, require_columns
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.scratch import materialize, temporary

DETECTOR_COLUMNS = (
    "anomaly_score",
    "if_anomaly",
    "mz_max_zscore",
    "mz_anomaly",
    "detected_anomaly",
)

# Maps each detector name in a comparison to its flag column.
COMPARED_FLAGS = {
    "rule_based": "is_anomaly",
    "isolation_forest": "if_anomaly",
    "multivariate_z": "mz_anomaly",
    "combined": "detected_anomaly",
}

_MISSING_DETECTION_HINT = "call detect_anomalies first"


@dataclass(frozen=True)
class FittedDetectors:
    """Fitted forest and z-score models. A row is a ``detected_anomaly`` if either flags it."""

    forest: ForestModel
    zscore: ZScoreModel

    @property
    def features(self) -> list[str]:
        """The feature columns used by either model."""
        return list(
            dict.fromkeys([*self.forest.forest.medians, *self.zscore.baselines])
        )

    def transform(self, df: DataFrame, own_medians: bool = True) -> DataFrame:
        """Add the ``DETECTOR_COLUMNS``. For streaming input, pass ``own_medians=False``."""
        return _add_combined_flag(
            self.zscore.transform(self.forest.transform(df, own_medians))
        )

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add the forest and combined flags to the rows stored by ``Detectors.fit_and_score``."""
        return _add_combined_flag(self.forest.flag(scored_df))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both models, overwriting any existing ones."""
        forest_path, zscore_path = self.paths(path)
        run_concurrently(
            spark,
            lambda: self.forest.save(spark, forest_path),
            lambda: self.zscore.save(spark, zscore_path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedDetectors":
        """Load both saved models. Raises ``NotFittedError`` if either is missing."""
        forest_path, zscore_path = cls.paths(path)
        return cls(
            ForestModel.load(spark, forest_path), ZScoreModel.load(spark, zscore_path)
        )

    @staticmethod
    def paths(path: str) -> tuple[str, str]:
        """Return the forest and z-score model paths under ``path``."""
        return files.join(path, "forest"), files.join(path, "zscore")


@dataclass(frozen=True)
class Detectors:
    """Detector settings. With fewer than two rows, no forest is trained and no row is flagged."""

    forest: IsolationForest = IsolationForest()
    zscore: ZScoreDetector = ZScoreDetector()

    @classmethod
    def of(
        cls,
        features: Sequence[str] | None = None,
        contamination: float = 0.1,
        z_threshold: float = 3.0,
        seed: int = 42,
        row_key: str = ROW_ID,
    ) -> "Detectors":
        """Configure both detectors with the same features."""
        features = tuple(features or DETECTOR_FEATURES)
        return cls(
            IsolationForest(features, contamination, seed, row_key=row_key),
            ZScoreDetector(features, z_threshold),
        )

    @property
    def inputs(self) -> list[str]:
        """The input columns used for fitting, when present."""
        names = [self.forest.row_key, *self.forest.features, *self.zscore.features]
        return list(dict.fromkeys(names))

    def fit(self, features_df: DataFrame) -> FittedDetectors:
        """Fit both detectors on a materialized feature table."""
        fit_tasks = (
            lambda: self.forest.fit(features_df, self._grow(features_df)),
            lambda: self.zscore.fit(features_df),
        )
        return FittedDetectors(*run_concurrently(features_df.sparkSession, *fit_tasks))

    def fit_and_score(
        self,
        features_df: DataFrame,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> tuple[FittedDetectors, DataFrame]:
        """Fit on a materialized table; return both models and the table with ``DETECTOR_COLUMNS``.

        The forest's threshold depends on all scores, so the scored rows are materialized once with
        ``store``.
        """
        fit_tasks = (
            lambda: self._grow(features_df),
            lambda: self.zscore.fit(features_df),
        )
        forest, zscore = run_concurrently(features_df.sparkSession, *fit_tasks)
        scored_df = store(zscore.transform(forest.score(features_df)))
        models = FittedDetectors(self.forest.calibrate(forest, scored_df), zscore)
        return models, models.flag(scored_df)

    def _grow(self, features_df: DataFrame) -> Forest:
        try:
            return self.forest.grow(features_df)
        except TooFewRowsError:
            return Forest.without_trees()


def detect_anomalies(
    df: DataFrame, detectors: Detectors = Detectors(), keep: Sequence[str] | None = None
) -> DataFrame:
    """Fit both detectors on a feature table and add the ``DETECTOR_COLUMNS``.

    ``df`` is materialized once. Use ``keep`` to list the input columns needed downstream; the
    others are neither stored with the scores nor returned.
    """
    keep = df.columns if keep is None else list(keep)
    input_only_cols = [
        name for name in get_existing_columns(df, detectors.inputs) if name not in keep
    ]

    def materialize_scores(scored_df: DataFrame) -> DataFrame:
        return materialize(scored_df.drop(*input_only_cols), "scored")

    with temporary(
        df.select(*map(column, keep), *input_only_cols), "features"
    ) as features_df:
        _, flagged_df = detectors.fit_and_score(features_df, materialize_scores)
    return flagged_df


def detection_summary(flagged_df: DataFrame) -> DataFrame:
    """Return the count and percentage of rows flagged by each detector and by their union."""
    flags = {
        "isolation_forest": "if_anomaly",
        "multivariate_zscore": "mz_anomaly",
        "combined (union)": "detected_anomaly",
    }
    total = F.col("total_rows")
    rows = [
        (name, total, F.col(flag), rounded_percent(F.col(flag), total))
        for name, flag in flags.items()
    ]
    return _count_flags(flagged_df, list(flags.values())).select(
        explode_rows(["detector", "total_rows", "flagged", "pct"], rows)
    )


def detector_comparison(flagged_df: DataFrame) -> DataFrame:
    """Return two rows: flagged and unflagged counts for each entry in ``COMPARED_FLAGS``."""
    flagged = [F.col(flag) for flag in COMPARED_FLAGS.values()]
    unflagged = [F.col("total_rows") - count for count in flagged]
    return _count_flags(flagged_df, list(COMPARED_FLAGS.values())).select(
        explode_rows(
            ["flag", *COMPARED_FLAGS],
            [(F.lit(True), *flagged), (F.lit(False), *unflagged)],
        )
    )


def detector_agreement(enriched_df: DataFrame) -> DataFrame:
    """Count rows and slow writes per combination of flags, to show where detectors disagree."""
    flags = {name: flag for name, flag in COMPARED_FLAGS.items() if name != "combined"}
    require_columns(enriched_df, [*flags.values(), LABEL_COLUMN], "call enrich first")
    return enriched_df.groupBy(
        *(F.col(flag).alias(name) for name, flag in flags.items())
    ).agg(
        F.count("*").alias("row_count"), F.count_if(is_slow_write()).alias("slow_rows")
    )


def score_statistics(flagged_df: DataFrame) -> DataFrame:
    """Return one row with each detector's mean and maximum score, rounded to three decimals."""
    score_cols = ["anomaly_score", "mz_max_zscore"]
    require_columns(flagged_df, score_cols, _MISSING_DETECTION_HINT)
    return flagged_df.agg(
        *(
            F.bround(agg_fn(score_col), 3).alias(f"{score_col}_{suffix}")
            for score_col in score_cols
            for suffix, agg_fn in (("mean", F.avg), ("max", F.max))
        )
    )


def _count_flags(flagged_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    require_columns(flagged_df, flags, _MISSING_DETECTION_HINT)
    counts = [F.count_if(flag).alias(flag) for flag in flags]
    return flagged_df.agg(F.count("*").alias("total_rows"), *counts)


def _add_combined_flag(df: DataFrame) -> DataFrame:
    flagged_df = df.withColumn(
        "detected_anomaly", F.col("if_anomaly") | F.col("mz_anomaly")
    )
    other_cols = [column(name) for name in df.columns if name not in DETECTOR_COLUMNS]
    return flagged_df.select(*other_cols, *DETECTOR_COLUMNS)
