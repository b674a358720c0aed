"""Reporting and profiling jobs that leave their input unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.operators import profiling
from drivegauge.operators.cleaning import clean
from drivegauge.operators.coercion import coerce
from drivegauge.operators.features import FEATURE_INPUTS
from drivegauge.operators.quality import QualityReport
from drivegauge.operators.quality_rules import QualityRules
from drivegauge.operators.run_report import RUN_REPORT_INPUT_COLUMNS, run_report
from drivegauge.operators.timeseries import build_features
from drivegauge.schema import get_existing_columns
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.scratch import materialize, temporary
from drivegauge.sources.tables import read_table, save_and_reload, write_table


@dataclass(frozen=True)
class QualityResult:
    """The flattened ``report`` of all quality checks, and the unfiltered ``typed`` table."""

    report: DataFrame
    typed: DataFrame


@dataclass(frozen=True)
class ProfileResult:
    """The four tables of a statistical profile. Optional ones are None if their inputs are missing."""

    distribution: DataFrame
    skew: DataFrame
    correlation: DataFrame | None
    groups: DataFrame | None


def run_quality_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: QualityRules | None = None,
    as_of: datetime | None = None,
) -> QualityResult:
    """Run all quality checks on a feed, saving the report and typed table if ``output`` is set.

    String columns are cast once, and the checks read the materialized result.
    """
    raw_df = read_feed(spark, source)
    rules = rules or QualityRules()
    typed_df = coerce(raw_df, rules.numeric_columns)
    if output is None:
        materialized_df = materialize(typed_df, "typed")
    else:
        materialized_df = save_and_reload(typed_df, files.join(output, "typed"))
    report_df = QualityReport(raw_df, rules, as_of, typed=materialized_df).flat()
    return QualityResult(
        save_report(report_df, output, "quality_report"), materialized_df
    )


def run_test_run_report(
    spark: SparkSession, source: str, output: str, runs: str
) -> DataFrame:
    """Report on each test run from the cleaned feed. A rerun overwrites the saved table."""
    runs_df = read_table(spark, runs)
    cleaned_df = clean(read_feed(spark, source)).select(*RUN_REPORT_INPUT_COLUMNS)
    with temporary(cleaned_df, "cleaned") as materialized_df:
        return save_and_reload(run_report(materialized_df, runs_df), output)


def run_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Sequence[str] | None = None,
) -> ProfileResult:
    """Derive and profile a feed's features. ``columns`` selects which distributions to compute."""
    typed_df = coerce(read_feed(spark, source))
    missing_columns = [name for name in FEATURE_INPUTS if name not in typed_df.columns]
    null_placeholders = dict.fromkeys(missing_columns, F.lit(None).cast("double"))
    features_df = build_features(typed_df.withColumns(null_placeholders)).drop(
        *missing_columns
    )
    selected_columns = [
        *(columns or profiling.PROFILE_COLUMNS),
        *profiling.CORRELATED_COLUMNS,
        *profiling.GROUP_KEYS,
        *profiling.GROUP_MEASURES,
    ]
    materialized_df = materialize(
        features_df.select(get_existing_columns(features_df, selected_columns)),
        "features",
    )
    return profile(materialized_df, output, columns)


def profile(
    df: DataFrame, output: str | None = None, columns: Sequence[str] | None = None
) -> ProfileResult:
    """Profile a materialized DataFrame. If ``output`` is set, save each report as CSV with a header."""

    def profile_distribution_and_skew() -> tuple[DataFrame, DataFrame]:
        distribution_df = save_report(
            profiling.distribution(df, columns), output, "distribution"
        )
        return distribution_df, save_report(
            profiling.skew(distribution_df), output, "metric_skew"
        )

    def profile_correlation() -> DataFrame | None:
        if not get_existing_columns(df, profiling.CORRELATED_COLUMNS):
            return None
        return save_report(profiling.correlation(df), output, "metric_correlation")

    def profile_groups() -> DataFrame | None:
        group_keys = get_existing_columns(df, profiling.GROUP_KEYS)
        if not group_keys or not get_existing_columns(df, profiling.GROUP_MEASURES):
            return None
        return save_report(profiling.group_profile(df), output, "group_profile")

    spark = df.sparkSession
    distribution_and_skew, *other_reports = run_concurrently(
        spark, profile_distribution_and_skew, profile_correlation, profile_groups
    )
    return ProfileResult(*distribution_and_skew, *other_reports)


def save_report(report_df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Materialize a report and save it as CSV with a header. If ``folder`` is None, return it as is."""
    if folder is None:
        return report_df
    materialized_df = materialize(report_df, name)
    write_table(materialized_df, files.join(folder, name), "csv")
    return materialized_df
