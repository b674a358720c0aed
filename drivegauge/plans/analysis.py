"""End-to-end analysis of a raw feed. Cleaning is skipped, so data quality issues remain visible."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import Detectors
from drivegauge.operators.quality import QualityReport
from drivegauge.operators.rules import apply_rules, fit_baseline
from drivegauge.plans.dashboard import publish_for_dashboard
from drivegauge.plans.enrichment import (
    ENRICHMENT_COLUMNS,
    build_all_features,
    enrich_features,
)
from drivegauge.plans.reports import ProfileResult, profile, save_report
from drivegauge.plans.warehouse import star_schema
from drivegauge.schema import get_existing_columns
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.tables import FileFormat, save_and_reload, write_table


@dataclass(frozen=True)
class AnalysisResult:
    """The quality report, profile, enriched rows and star schema tables (keyed by name)."""

    quality: DataFrame
    profile: ProfileResult
    enriched: DataFrame
    star: dict[str, DataFrame]


def run_analysis(
    spark: SparkSession,
    source: str,
    output: str,
    contamination: float = 0.1,
    z_threshold: float = 3.0,
    as_of: datetime | None = None,
    file_format: FileFormat = "parquet",
) -> AnalysisResult:
    """Validate, profile and enrich a Parquet or CSV feed, and publish the dashboard tables.

    Writes the reports to ``output`` as CSV, the feature and rule flag tables as Parquet, and the
    enriched rows and three marts in ``file_format``. A rerun overwrites them.
    """
    detectors = Detectors.of(contamination=contamination, z_threshold=z_threshold)
    raw_df = read_feed(spark, source)
    features_df = save_and_reload(
        build_all_features(coerce(raw_df)), files.join(output, "features")
    )
    quality_report = QualityReport(
        raw_df, as_of=as_of, typed=_extract_typed_feed(raw_df, features_df)
    )
    baseline = fit_baseline(features_df)
    quality_df, enriched_df, profile_result, _ = run_concurrently(
        spark,
        lambda: save_report(quality_report.flat(), output, "quality_report"),
        lambda: publish_for_dashboard(
            enrich_features(features_df, detectors, baseline), output, file_format
        ),
        lambda: profile(features_df, output),
        lambda: write_table(
            apply_rules(features_df, baseline), files.join(output, "rule_flags")
        ),
    )
    return AnalysisResult(
        quality_df, profile_result, enriched_df, star_schema(enriched_df)
    )


def _extract_typed_feed(raw_df: DataFrame, features_df: DataFrame) -> DataFrame | None:
    """Return ``features_df`` as the typed feed, or None if enrichment overwrites an input column."""
    return None if get_existing_columns(raw_df, ENRICHMENT_COLUMNS) else features_df
