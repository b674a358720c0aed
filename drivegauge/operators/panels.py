"""Source tables for the dashboard panels, built from enriched readings and the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions import utc
from drivegauge.functions.numeric import share
from drivegauge.operators.quantiles import box_statistics
from drivegauge.operators.root_cause import CONFIDENCE_COLUMN, LABEL_COLUMN
from drivegauge.schema import WRITE_LATENCY

NO_DEVICE_NAME = "(no device name)"
# A device model gets the first band whose threshold its anomaly rate exceeds, otherwise "low".
SEVERITY_BANDS = {"high": 0.15, "medium": 0.05}

_HOURS = list(range(24))


def device_health(enriched: DataFrame) -> DataFrame:
    """Return anomaly rate, mean write latency and severity per device model, healthiest first."""
    band_exprs = [
        F.when(F.col("anomaly_rate") > threshold, band)
        for band, threshold in SEVERITY_BANDS.items()
    ]
    return (
        enriched.groupBy("device_name")
        .agg(
            share("detected_anomaly").alias("anomaly_rate"),
            F.count("run_id").alias("row_count"),
            F.avg(WRITE_LATENCY).alias("mean_latency"),
        )
        .fillna({"device_name": NO_DEVICE_NAME})
        .withColumn("band", F.coalesce(*band_exprs, F.lit("low")))
        .orderBy("anomaly_rate", "device_name")
    )


def latency_vs_iops(enriched: DataFrame) -> DataFrame:
    """Return mean IOPS, write latency and anomaly rate for each device model with both metrics."""
    metrics = ["total_iops", WRITE_LATENCY]
    return (
        enriched.groupBy("device_name")
        .agg(*map(_mean, metrics), share("detected_anomaly").alias("anomaly_rate"))
        .dropna(subset=metrics)
    )


def soc_breakdown(overview: DataFrame) -> DataFrame:
    """Aggregate the device overview by SoC model, weighting all devices equally."""
    return _breakdown(overview, "soc_model", WRITE_LATENCY, "total_iops")


def tier_breakdown(overview: DataFrame) -> DataFrame:
    """Aggregate the device overview by storage tier, with the anomaly rate as a percentage."""
    tiers_df = _breakdown(overview, "storage_tier", WRITE_LATENCY)
    return tiers_df.select("storage_tier", WRITE_LATENCY, _rate_as_percentage())


def hourly_box(enriched: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Compute box-plot statistics of a score for each UTC hour."""
    timestamped_df = enriched.filter(F.isnotnull("event_ts"))
    bucketed_df = timestamped_df.withColumn(
        "hour_bucket", utc.truncate_to_hour("event_ts")
    )
    return box_statistics(bucketed_df, ["hour_bucket"], score).orderBy("hour_bucket")


def cause_box(enriched: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Compute box-plot statistics of a score for each root cause, most frequent first."""
    return box_statistics(enriched, [LABEL_COLUMN], score).orderBy(
        F.desc("row_count"), LABEL_COLUMN
    )


def flag_heatmap(enriched: DataFrame) -> DataFrame:
    """Compute latency spike and rising trend rates per root cause, for all 24 hours of the day."""
    cell_stats = F.struct(
        F.count("*").alias("row_count"),
        share("latency_spike").alias("latency_spike_rate"),
        share("latency_trend_flag").alias("latency_trend_rate"),
    )
    return (
        _with_hour_of_day(enriched)
        .groupBy(LABEL_COLUMN, "hour_of_day")
        .agg(cell_stats.alias("cell"))
        .groupBy(LABEL_COLUMN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "cell"))).alias(
                "cells"
            )
        )
        .withColumn("hour_of_day", F.explode(F.lit(_HOURS)))
        .withColumn("cell", F.try_element_at("cells", "hour_of_day"))
        .select(LABEL_COLUMN, "hour_of_day", "cell.*")
        .fillna({"row_count": 0})
    )


def flag_grid(enriched: DataFrame, flag_col: str) -> DataFrame:
    """Pivot a flag's rate into one row per root cause, with columns ``hour_00`` to ``hour_23``."""
    pivoted_df = (
        _with_hour_of_day(enriched)
        .groupBy(LABEL_COLUMN)
        .pivot("hour_of_day", _HOURS)
        .agg(share(flag_col))
    )
    return pivoted_df.toDF(LABEL_COLUMN, *(f"hour_{hour:02}" for hour in _HOURS))


def timeline_panel(timeline: DataFrame) -> DataFrame:
    """Format the hourly mart for plotting: hour labels, anomaly percentage and detector counts."""
    return timeline.select(
        F.substring_index(utc.format_timestamp("hour_bucket"), ":", 2).alias("item"),
        F.col("total_rows").alias("row_count"),
        _rate_as_percentage(),
        "if_anomaly",
        "mz_anomaly",
    )


def root_cause_panel(causes: DataFrame) -> DataFrame:
    """Format the root-cause mart for plotting, least frequent cause first."""
    return causes.select(
        F.col(LABEL_COLUMN).alias("item"),
        "row_count",
        _rate_as_percentage(),
        CONFIDENCE_COLUMN,
    ).orderBy("row_count")


def mart_panels(timeline: DataFrame, causes: DataFrame) -> DataFrame:
    """Union the timeline and root-cause panels, with a ``panel`` column identifying each."""
    timeline_panel_df = timeline_panel(timeline).select(
        F.lit("timeline").alias("panel"), "*"
    )
    cause_panel_df = root_cause_panel(causes).select(
        F.lit("root_cause").alias("panel"), "*"
    )
    return timeline_panel_df.unionByName(cause_panel_df, allowMissingColumns=True)


def _breakdown(overview: DataFrame, group_key: str, *metrics: str) -> DataFrame:
    return (
        overview.filter(F.isnotnull(group_key))
        .groupBy(group_key)
        .agg(*map(_mean, metrics), _mean("anomaly_rate"))
        .orderBy(F.desc("anomaly_rate"), group_key)
    )


def _with_hour_of_day(enriched: DataFrame) -> DataFrame:
    timestamped_df = enriched.filter(F.isnotnull("event_ts"))
    return timestamped_df.withColumn("hour_of_day", utc.hour_of_day("event_ts"))


def _mean(name: str) -> Column:
    return F.avg(name).alias(name)


def _rate_as_percentage() -> Column:
    return (F.col("anomaly_rate") * 100).alias("anomaly_rate_pct")
