"""Compare isolation forest hyperparameter settings by their agreement with the rule-based flags."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.operators.coercion import coerce
from drivegauge.operators.features import DETECTOR_FEATURES, add_total_iops
from drivegauge.operators.forest import IsolationForest
from drivegauge.operators.imputation import medians
from drivegauge.operators.rules import apply_rules
from drivegauge.operators.timeseries import build_features
from drivegauge.schema import ROW_ID
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.scratch import temporary
from drivegauge.sources.tables import save_and_reload, create_local_dataframe

STANDARD_SETTINGS = {
    "default": {},
    "auto_contamination": {"contamination": "auto"},
    "bootstrap": {"bootstrap": True},
    "half_features": {"feature_share": 0.5},
}
TUNABLE_PARAMS = (
    "contamination",
    "bootstrap",
    "feature_share",
    "tree_count",
    "sample_size",
    "seed",
)

_COMPARISON_SCHEMA = (
    "setting string, total_rows long, rule_rows long, cutoff double, flagged long, "
    "rule_hits long, tree_features int, mean_score double"
)


def run_forest_tuning(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Mapping[str, Mapping[str, Any]] = STANDARD_SETTINGS,
) -> DataFrame:
    """Train a forest for each named setting and compare its flags with the rule-based flags.

    Each setting holds ``IsolationForest`` parameters from ``TUNABLE_PARAMS``. Models are saved to
    ``models/<name>`` and the returned table to ``comparison``. Features and medians are computed
    once, and settings that differ only in contamination share their trees and scores.
    """
    detectors_by_base: dict[IsolationForest, dict[str, IsolationForest]] = {}
    for name, params in settings.items():
        if not name.isidentifier() or not set(params) <= set(TUNABLE_PARAMS):
            raise ValueError(
                f"The setting {name!r} needs a plain name and options of {TUNABLE_PARAMS}"
            )
        detector = IsolationForest(**params)
        detectors_by_base.setdefault(replace(detector, contamination="auto"), {})[
            name
        ] = detector

    features = build_features(
        apply_rules(add_total_iops(coerce(read_feed(spark, source))))
    )
    with temporary(
        features.select(ROW_ID, "is_anomaly", *DETECTOR_FEATURES), "features"
    ) as materialized_df:
        compare = partial(
            _compare_detectors,
            materialized_df,
            medians(materialized_df),
            files.join(output, "models"),
        )
        results = run_concurrently(
            spark, *(partial(compare, *group) for group in detectors_by_base.items())
        )
    comparison = create_local_dataframe(
        spark, [row for rows in results for row in rows], _COMPARISON_SCHEMA
    )
    return save_and_reload(comparison.coalesce(1), files.join(output, "comparison"))


def _compare_detectors(
    stored: DataFrame,
    fills: Mapping[str, float],
    folder: str,
    trees: IsolationForest,
    detectors: Mapping[str, IsolationForest],
) -> list[tuple]:
    """Train one forest and score the rows once, then calibrate, save and evaluate each detector."""
    forest, rows = trees.grow(stored, fills), []
    with temporary(
        forest.score(stored).select("anomaly_score", "is_anomaly"), "scores"
    ) as scores:
        for name, detector in detectors.items():
            model = detector.calibrate(forest, scores)
            model.save(stored.sparkSession, files.join(folder, name))
            metrics = model.flag(scores).agg(
                F.count("*"),
                F.count_if("is_anomaly"),
                F.lit(model.cutoff),
                F.count_if("if_anomaly"),
                F.count_if(F.col("if_anomaly") & F.col("is_anomaly")),
                F.lit(forest.most_features_in_a_tree()),
                F.avg("anomaly_score"),
            )
            rows.append((name, *metrics.first()))
    return rows
