"""Telemetry validation rules and data quality scoring."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivegauge.functions.numeric import holds, percent
from drivegauge.schema import METRICS, TELEMETRY_COLUMNS, column

Range = tuple[float | None, float | None]

# Inclusive (min, max) bounds for the validated metrics; None means unbounded.
VALID_RANGES: dict[str, Range] = {
    "cpu_usage_pct": (0, 100),
    "memory_usage_pct": (0, 100),
    "utilization_pct": (0, 100),
    "io_wait_pct": (0, 100),
    "latency_read_p99_ms": (0, None),
    "latency_write_p99_ms": (0, None),
    "read_iops": (0, None),
    "write_iops": (0, None),
    "nvme_queue_depth": (0, None),
}
# Storage tiers and SoC models present in the fleet.
VALID_STORAGE_TIERS = ("128GB", "256GB", "512GB", "1TB")
VALID_SOC_MODELS = ("A15", "A16", "A17", "M1", "M2")

CATEGORY_RULE_COUNT = 2


@dataclass
class QualityRules:
    """Validation rules. Each field fully replaces its default unless it is None or empty."""

    expected_columns: Sequence[str] | None = None
    numeric_columns: Sequence[str] | None = None
    ranges: Mapping[str, Range] | None = None
    storage_tiers: Collection[str] | None = None
    soc_models: Collection[str] | None = None

    def __post_init__(self) -> None:
        self.expected_columns = self.expected_columns or TELEMETRY_COLUMNS
        self.numeric_columns = self.numeric_columns or METRICS
        self.ranges = self.ranges or VALID_RANGES
        self.storage_tiers = self.storage_tiers or VALID_STORAGE_TIERS
        self.soc_models = self.soc_models or VALID_SOC_MODELS

    def range_checks(self, columns: Collection[str]) -> dict[str, Column]:
        """Return a violation predicate for each range rule on ``columns``. Nulls are valid."""
        checks = {}
        for name, (lower_bound, upper_bound) in self.ranges.items():
            if name in columns:
                value = column(name).try_cast("double")
                checks[name] = holds(
                    (value < F.lit(lower_bound)) | (value > F.lit(upper_bound))
                )
        return checks

    def category_checks(self, columns: Collection[str]) -> dict[str, Column]:
        """Return a violation predicate for each category rule on ``columns``. Nulls are invalid."""
        allowed = {"soc_model": self.soc_models, "storage_tier": self.storage_tiers}
        return {
            name: ~holds(F.col(name).isin(sorted(values)))
            for name, values in allowed.items()
            if name in columns
        }


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def row_violation_counts(
    rules: QualityRules, columns: Collection[str]
) -> dict[str, Column]:
    """Count null cells, range violations and category violations in each typed row."""
    return {
        "null_cells": count_true(F.isnull(column(name)) for name in columns),
        "range_violations": count_true(rules.range_checks(columns).values()),
        "category_violations": count_true(rules.category_checks(columns).values()),
    }


def violation_scores(
    column_count: Column | int, range_rule_count: Column | int
) -> dict[str, Column]:
    """Compute scores from 0 to 100 using ``row_count`` and the summed ``row_violation_counts``.

    Each score is the percentage of checked cells that passed. Missing columns are not penalized.
    """
    row_count = F.col("row_count")
    cell_count = row_count * column_count
    range_checks_per_row = F.greatest(F.lit(range_rule_count), F.lit(1))
    return {
        "completeness": percent(cell_count - F.col("null_cells"), cell_count),
        "validity": _passed(
            F.col("range_violations"), row_count * range_checks_per_row
        ),
        "consistency": _passed(
            F.col("category_violations"), row_count * CATEGORY_RULE_COUNT
        ),
    }


def quality_scores(
    column_count: Column | int, range_rule_count: Column | int
) -> dict[str, Column]:
    """Return ``violation_scores``, uniqueness from the ``distinct_rows`` column, and their mean."""
    scores = violation_scores(column_count, range_rule_count)
    row_count = F.col("row_count")
    components = {
        "completeness": scores["completeness"],
        "validity": scores["validity"],
        "uniqueness": _passed(row_count - F.col("distinct_rows"), row_count),
        "consistency": scores["consistency"],
    }
    return {
        **components,
        "overall_dq_score": sum(components.values()) / len(components),
    }


def _passed(failure_count: Column, check_count: Column) -> Column:
    return F.coalesce(percent(check_count - failure_count, check_count), F.lit(100.0))
