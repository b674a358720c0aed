"""Row-level features, each derived from a single reading.

A feature is null if an input is null, its divisor is 0 or its result is not finite.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import finite_or_null, safe_divide
from drivegauge.schema import WRITE_LATENCY, require_columns

# The metrics that the static features are derived from.
FEATURE_INPUTS = (
    "read_iops",
    "write_iops",
    "read_throughput_mb_s",
    "write_throughput_mb_s",
    "latency_write_p99_ms",
    "nvme_queue_depth",
    "cpu_usage_pct",
    "io_wait_pct",
    "host_writes_mb",
    "nand_writes_mb",
)

# The columns that ``add_static_features`` adds, in order.
STATIC_FEATURES = (
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "total_iops",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
)

# Default input features for the anomaly detectors. Burstiness comes from ``timeseries``.
DETECTOR_FEATURES = (
    "latency_write_p99_ms",
    "latency_read_p99_ms",
    "cpu_usage_pct",
    "io_wait_pct",
    "memory_usage_pct",
    "nvme_queue_depth",
    "total_iops",
    "write_amplification",
    "saturation_score",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
)


def add_static_features(df: DataFrame) -> DataFrame:
    """Add all ``STATIC_FEATURES``. The transform is stateless, so it also works on a stream."""
    require_columns(df, FEATURE_INPUTS, "the features are derived from these metrics")
    return (
        df.transform(add_efficiency).transform(add_saturation).transform(add_workload)
    )


def add_efficiency(df: DataFrame) -> DataFrame:
    """Add write amplification, which drives flash wear, and throughput per I/O operation."""
    throughput = F.col("read_throughput_mb_s") + F.col("write_throughput_mb_s")
    return df.withColumns(
        {
            "write_amplification": safe_divide("nand_writes_mb", "host_writes_mb"),
            "throughput_per_iop": safe_divide(throughput, _total_iops()),
        }
    )


def add_saturation(df: DataFrame) -> DataFrame:
    """Add the saturation score (queue depth times write latency), which rises with I/O backlog."""
    return df.withColumn(
        "saturation_score",
        finite_or_null(F.col("nvme_queue_depth") * F.col(WRITE_LATENCY)),
    )


def add_workload(df: DataFrame) -> DataFrame:
    """Add total IOPS, its read fraction, and the ratios CPU to I/O wait and I/O wait to latency."""
    return add_total_iops(df).withColumns(
        {
            "io_mix": safe_divide("read_iops", "total_iops"),
            "cpu_to_io_ratio": safe_divide("cpu_usage_pct", "io_wait_pct"),
            "io_wait_to_latency_ratio": safe_divide("io_wait_pct", WRITE_LATENCY),
        }
    )


def add_total_iops(df: DataFrame) -> DataFrame:
    """Add ``total_iops``, the sum of read and write IOPS."""
    return df.withColumn("total_iops", _total_iops())


def _total_iops() -> Column:
    return finite_or_null(F.col("read_iops") + F.col("write_iops"))
