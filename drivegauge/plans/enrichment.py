"""Enrich readings with features, rule flags, root causes, trends and scores, without cleaning them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType

from drivegauge.operators.detectors import DETECTOR_COLUMNS, Detectors, detect_anomalies
from drivegauge.operators.features import (
    STATIC_FEATURES,
    add_static_features,
    add_total_iops,
)
from drivegauge.operators.root_cause import (
    CONFIDENCE_COLUMN,
    LABEL_COLUMN,
    label_root_causes,
)
from drivegauge.operators.rules import (
    RULE_COLUMNS,
    RULE_FLAGS,
    apply_rules,
    fit_baseline,
)
from drivegauge.operators.timeseries import (
    ROLLING_FEATURES,
    TREND_FEATURES,
    add_time_series_features,
)
from drivegauge.operators.zscore import ZScoreModel
from drivegauge.schema import TYPED_SCHEMA, column
from drivegauge.sources.scratch import materialize

ENRICHMENT_COLUMNS = (
    *STATIC_FEATURES,
    *ROLLING_FEATURES,
    *RULE_COLUMNS,
    LABEL_COLUMN,
    CONFIDENCE_COLUMN,
    *TREND_FEATURES,
    *DETECTOR_COLUMNS,
)

_FLAG_COLUMNS = (
    *RULE_FLAGS,
    "is_anomaly",
    "latency_trend_flag",
    "latency_spike",
    "iops_spike",
    "if_anomaly",
    "mz_anomaly",
    "detected_anomaly",
)
ENRICHED_TYPES = (
    {field.name: field.dataType for field in TYPED_SCHEMA}
    | dict.fromkeys(ENRICHMENT_COLUMNS, DoubleType())
    | dict.fromkeys(_FLAG_COLUMNS, BooleanType())
    | dict.fromkeys(("root_cause", LABEL_COLUMN), StringType())
)


def enrich(
    typed_df: DataFrame,
    columns: Sequence[str] | None = None,
    detectors: Detectors = Detectors(),
) -> DataFrame:
    """Add ``ENRICHMENT_COLUMNS`` to a typed DataFrame, optionally selecting only ``columns``.

    The detectors need materialized input, and Spark cannot prune columns across that boundary.
    Passing ``columns`` avoids reading, shuffling and writing unused columns.
    """
    if columns is None:
        return enrich_features(
            materialize(build_all_features(typed_df), "features"), detectors
        )
    labelled_df = label_root_causes(build_all_features(typed_df))
    if not set(columns).isdisjoint(RULE_COLUMNS):
        labelled_df = apply_rules(labelled_df, fit_baseline(add_total_iops(typed_df)))
    passthrough_columns = [name for name in columns if name not in DETECTOR_COLUMNS]
    return detect_anomalies(labelled_df, detectors, passthrough_columns).select(
        *map(column, columns)
    )


def build_all_features(typed_df: DataFrame) -> DataFrame:
    """Add static, rolling and trend features. This is the enrichment step that requires a shuffle."""
    return add_time_series_features(add_static_features(typed_df))


def enrich_features(
    features_df: DataFrame,
    detectors: Detectors = Detectors(),
    baseline: ZScoreModel | None = None,
) -> DataFrame:
    """Add the remaining ``ENRICHMENT_COLUMNS`` to the materialized output of ``build_all_features``.

    For a table this wide, rescoring is cheaper than storing it with its training scores. Scores
    are therefore recomputed on every read, so materialize the result before reusing it.
    """
    scored_df = detectors.fit(features_df).transform(features_df, own_medians=False)
    labelled_df = label_root_causes(
        apply_rules(scored_df, baseline or fit_baseline(features_df))
    )
    return labelled_df.select(
        *map(column, features_df.drop(*ENRICHMENT_COLUMNS).columns), *ENRICHMENT_COLUMNS
    )
