"""Publish and load dashboard tables. A folder is the only interface between analysis and dashboard."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, TimestampType

from drivegauge.operators import panels, star
from drivegauge.plans.enrichment import ENRICHED_TYPES
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import (
    FileFormat,
    publish,
    read_table,
    save_and_reload,
    cast_columns,
)

_MART_TYPES = (
    ENRICHED_TYPES
    | dict.fromkeys(("row_count", "total_rows", *star.TIMELINE_FLAGS), LongType())
    | {"anomaly_rate": DoubleType(), "hour_bucket": TimestampType()}
)


@dataclass(frozen=True)
class PublishedTables:
    """The published enriched table and data marts, with typed columns."""

    enriched: DataFrame
    overview: DataFrame
    timeline: DataFrame
    causes: DataFrame


def publish_for_dashboard(
    enriched_df: DataFrame, folder: str, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Write the enriched rows and their three marts, and return a materialized copy of the rows."""
    if file_format == "parquet":
        materialized_df = save_and_reload(enriched_df, files.join(folder, "enriched"))
        publish(star.build_marts(materialized_df), folder)
    else:
        # CSV cannot distinguish empty strings from nulls, so build the marts from a separate copy.
        materialized_df = materialize(enriched_df, "enriched")
        publish(
            {"enriched": materialized_df, **star.build_marts(materialized_df)},
            folder,
            file_format,
        )
    return materialized_df


def load_published(spark: SparkSession, folder: str) -> PublishedTables:
    """Load the published tables from Parquet or CSV. Raises an error if a table is missing.

    A malformed ``event_ts`` is an expected data quality issue and becomes null. A malformed
    ``hour_bucket`` indicates a corrupt mart and fails the query that reads it.
    """

    def load_mart(name: str) -> DataFrame:
        mart_df = read_table(spark, files.join(folder, name))
        return cast_columns(mart_df, _MART_TYPES, strict=["hour_bucket"])

    return PublishedTables(
        cast_columns(read_table(spark, files.join(folder, "enriched")), ENRICHED_TYPES),
        load_mart("mart_device_overview"),
        load_mart("mart_anomaly_timeline"),
        load_mart("mart_root_cause"),
    )


def run_dashboard(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Build, save and return each panel's table, using only the tables published in ``source``."""
    tables = load_published(spark, source)
    builders = {
        "device_health": partial(panels.device_health, tables.enriched),
        "latency_vs_iops": partial(panels.latency_vs_iops, tables.enriched),
        "soc_breakdown": partial(panels.soc_breakdown, tables.overview),
        "tier_breakdown": partial(panels.tier_breakdown, tables.overview),
        "hourly_score_box": partial(panels.hourly_box, tables.enriched),
        "cause_score_box": partial(panels.cause_box, tables.enriched),
        "flag_heatmap": partial(panels.flag_heatmap, tables.enriched),
        "mart_panels": partial(panels.mart_panels, tables.timeline, tables.causes),
    }

    def save_panel(name: str) -> DataFrame:
        return save_and_reload(builders[name](), files.join(output, name))

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(save_panel, name) for name in builders)),
        )
    )
