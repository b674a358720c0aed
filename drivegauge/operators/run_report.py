"""Performance metrics per test run, compared with runs of the same SSD model and test type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import exceeds, safe_divide
from drivegauge.operators.joins import lookup_join
from drivegauge.operators.quantiles import describe
from drivegauge.operators.root_cause import SLOW_WRITE_THRESHOLD_MS
from drivegauge.schema import ROW_ID, WRITE_LATENCY
from drivegauge.sources.scratch import materialize

# Runs with the same values in these columns form a peer group.
PEER_GROUP_KEYS = ("ssd_model", "test_type")
RUN_REPORT_INPUT_COLUMNS = (
    ROW_ID,
    "run_id",
    "device_id",
    WRITE_LATENCY,
    "read_iops",
    "write_iops",
    "host_writes_mb",
    "nand_writes_mb",
    "thermal_throttling_events",
)


def run_report(stored_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per test run from stored readings with the ``RUN_REPORT_INPUT_COLUMNS``.

    Percentiles are exact. ``peer_latency_p50`` is the median over the pooled readings of all runs
    with the same ``PEER_GROUP_KEYS``, using null-safe equality. Runs without readings have zero
    counts.
    """
    host_writes = F.col("host_writes_mb")
    nand_writes = F.col("nand_writes_mb")
    counts = {
        "row_count": F.count("*"),
        "device_count": F.count_distinct("device_id"),
        "slow_rows": F.count_if(exceeds(WRITE_LATENCY, SLOW_WRITE_THRESHOLD_MS)),
    }
    measures = {
        "mean_iops": F.avg(F.col("read_iops") + F.col("write_iops")),
        "write_amplification": safe_divide(
            F.sum(F.when(host_writes.isNotNull(), nand_writes)),
            F.sum(F.when(nand_writes.isNotNull(), host_writes)),
        ),
        "throttling_events": F.sum("thermal_throttling_events"),
    }
    percentiles = {"latency_p50": 0.5, "latency_p99": 0.99}
    readings = stored_df.filter(F.isnotnull("run_id"))
    run_metrics = readings.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in (counts | measures).items())
    )
    run_percentiles = describe(readings, [WRITE_LATENCY], percentiles, ["run_id"])
    peer_readings = lookup_join(
        readings,
        runs.select("run_id", *PEER_GROUP_KEYS),
        ["run_id"],
        ROW_ID,
        how="inner",
    )
    peer_medians = describe(
        peer_readings, [WRITE_LATENCY], {"peer_latency_p50": 0.5}, PEER_GROUP_KEYS
    )
    peer_medians = materialize(
        peer_medians.select(*PEER_GROUP_KEYS, "peer_latency_p50"), "peers"
    )

    detail_columns = ["run_id", "firmware_version", *PEER_GROUP_KEYS]
    return (
        lookup_join(
            runs.select(detail_columns),
            peer_medians,
            PEER_GROUP_KEYS,
            spread_by="run_id",
        )
        .join(run_metrics, "run_id", "left")
        .join(run_percentiles.select("run_id", *percentiles), "run_id", "left")
        .select(*detail_columns, *counts, *percentiles, *measures, "peer_latency_p50")
        .fillna(dict.fromkeys(counts, 0))
        .withColumn("latency_ratio", safe_divide("latency_p50", "peer_latency_p50"))
    )
