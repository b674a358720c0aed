"""Inject synthetic slow-write incidents into healthy readings and measure detection recall."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.draws import uniform
from drivegauge.functions.numeric import share
from drivegauge.operators.root_cause import LABEL_COLUMN
from drivegauge.operators.sampling import RowSampler
from drivegauge.schema import READ_LATENCY, ROW_ID, WRITE_LATENCY, require_columns

NO_SCENARIO = "none"


@dataclass(frozen=True)
class Scenario:
    """An incident that resamples metrics uniformly from ``ranges`` in a ``share`` of the rows."""

    name: str
    share: float
    ranges: Mapping[str, tuple[float, float]]


# One scenario per root cause. Each range leaves a margin from that cause's thresholds.
SCENARIOS = (
    Scenario(
        "disk_bottleneck",
        0.06,
        {
            WRITE_LATENCY: (85, 180),
            READ_LATENCY: (60, 140),
            "io_wait_pct": (22, 55),
            "cpu_usage_pct": (30, 70),
            "memory_usage_pct": (40, 80),
            "nvme_queue_depth": (25, 64),
        },
    ),
    Scenario(
        "cpu_bottleneck",
        0.06,
        {
            WRITE_LATENCY: (85, 160),
            READ_LATENCY: (60, 120),
            "io_wait_pct": (2, 15),
            "cpu_usage_pct": (88, 100),
            "memory_usage_pct": (40, 80),
        },
    ),
    Scenario(
        "memory_pressure",
        0.05,
        {
            WRITE_LATENCY: (85, 150),
            READ_LATENCY: (60, 110),
            "io_wait_pct": (2, 15),
            "cpu_usage_pct": (30, 70),
            "memory_usage_pct": (88, 100),
        },
    ),
    Scenario(
        "suspicious_unknown",
        0.04,
        {
            WRITE_LATENCY: (85, 200),
            READ_LATENCY: (60, 160),
            "io_wait_pct": (0, 8),
            "cpu_usage_pct": (10, 40),
            "memory_usage_pct": (20, 60),
        },
    ),
)


def inject_scenarios(
    df: DataFrame,
    seed: int = 42,
    scenarios: Sequence[Scenario] = SCENARIOS,
    row_key: str = ROW_ID,
) -> DataFrame:
    """Inject scenarios into disjoint sets of rows and label them in a new ``scenario`` column.

    Each scenario is assigned its exact share of rows, in order, until no rows remain. Metrics
    missing from ``df`` are added and are null for unaffected rows.
    """
    return inject_scenarios_with_sampler(df, RowSampler(df, seed, row_key), scenarios)


def get_scenario_sample_specs(
    sampler: RowSampler, scenarios: Sequence[Scenario] = SCENARIOS
) -> list[tuple[str, int]]:
    """Return nested sample specs. A row belongs to the first scenario whose sample includes it."""
    cumulative_sizes = accumulate(
        sampler.at_least_one(scenario.share) for scenario in scenarios
    )
    return [("scenario", size) for size in cumulative_sizes]


def inject_scenarios_with_sampler(
    df: DataFrame, sampler: RowSampler, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Apply ``inject_scenarios`` using a shared sampler built over the same rows."""
    seed, row_key = sampler.seed, sampler.row_key
    sample_predicates = sampler.draw(get_scenario_sample_specs(sampler, scenarios))
    labels = [
        F.when(predicate, scenario.name)
        for predicate, scenario in zip(sample_predicates, scenarios)
    ]

    random_columns, metrics = {}, {}
    for scenario in scenarios:
        in_scenario = F.col("scenario") == scenario.name
        for metric, (low, high) in scenario.ranges.items():
            random_columns[f"_draw_{metric}"] = uniform(
                F.col(row_key), seed, f"scenario {metric}"
            )
            injected_value = low + (high - low) * F.col(f"_draw_{metric}")
            fallback_value = metrics.get(
                metric, F.col(metric) if metric in df.columns else None
            )
            metrics[metric] = F.when(in_scenario, injected_value).otherwise(
                fallback_value
            )
    labeled_df = df.withColumn("scenario", F.coalesce(*labels, F.lit(NO_SCENARIO)))
    return (
        labeled_df.withColumns(random_columns)
        .withColumns(metrics)
        .drop(*random_columns)
    )


def compute_scenario_recall(scored_df: DataFrame) -> DataFrame:
    """Count correct root cause labels and detector-flagged rows for each scenario."""
    required_columns = [
        "scenario",
        LABEL_COLUMN,
        "if_anomaly",
        "mz_anomaly",
        "detected_anomaly",
    ]
    require_columns(
        scored_df,
        required_columns,
        "inject scenarios, then detect anomalies and label root causes",
    )
    return scored_df.groupBy("scenario").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL_COLUMN) == F.col("scenario")).alias("label_matches"),
        F.count_if("if_anomaly").alias("if_flagged"),
        F.count_if("mz_anomaly").alias("mz_flagged"),
        F.count_if("detected_anomaly").alias("detected"),
        share("detected_anomaly").alias("detected_rate"),
    )
