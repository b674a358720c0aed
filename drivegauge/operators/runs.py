"""Joins and coverage checks between readings and the test runs table (one row per run)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.operators.joins import lookup_join
from drivegauge.schema import ROW_ID


def join_run_details(
    per_run_df: DataFrame, runs: DataFrame, detail_columns: Sequence[str]
) -> DataFrame:
    """Join run details to a table aggregated to a few rows per run, so the join key has no skew."""
    return per_run_df.join(runs.select("run_id", *detail_columns), "run_id", "left")


def join_run_details_to_readings(
    readings: DataFrame,
    runs: DataFrame,
    detail_columns: Sequence[str],
    row_key: str = ROW_ID,
) -> DataFrame:
    """Join run details to individual readings, which may be heavily skewed on ``run_id``."""
    known_runs = runs.select("run_id", *detail_columns).dropna(subset="run_id")
    return lookup_join(readings, known_runs, ["run_id"], spread_by=row_key)


def compute_run_coverage(
    readings: DataFrame, runs: DataFrame, row_key: str = ROW_ID
) -> DataFrame:
    """Reconcile readings with the runs table, returning one row per run ID found in either.

    ``status`` is null and ``is_known`` is false for IDs missing from the runs table, and
    ``row_count`` is 0 for runs without readings. ``early_rows`` and ``late_rows`` count readings
    before the run's start and after its end.
    """
    joined_df = join_run_details_to_readings(
        readings.select(row_key, "run_id", "event_ts"),
        runs,
        ["started_at", "ended_at"],
        row_key,
    )
    counts = {
        "row_count": F.count("*"),
        "early_rows": F.count_if(F.col("event_ts") < F.col("started_at")),
        "late_rows": F.count_if(F.col("event_ts") > F.col("ended_at")),
    }
    run_counts = joined_df.groupBy("run_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        runs.select("run_id", "status", F.lit(True).alias("is_known"))
        .join(run_counts, "run_id", "full")
        .fillna({"is_known": False} | dict.fromkeys(counts, 0))
    )
