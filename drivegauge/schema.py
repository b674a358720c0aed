"""Column names and schemas for the telemetry feed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Unique sequence number in arrival order. Defines which row is "first" and acts as the tiebreaker.
ROW_ID = "row_id"
# Duplicates share a row ID in shuffled test sets; these hold the new position and duplicate flag.
POSITION = "position"
IS_COPY = "is_copy"

READ_LATENCY = "latency_read_p99_ms"
WRITE_LATENCY = "latency_write_p99_ms"

READING_KEY = ("device_id", "event_ts")
DEVICE_ATTRIBUTES = ("device_name", "storage_tier", "soc_model")

# The numeric columns of a reading, in feed order.
METRICS = (
    "read_iops",
    "write_iops",
    "read_throughput_mb_s",
    "write_throughput_mb_s",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "utilization_pct",
    "nvme_queue_depth",
    "cpu_usage_pct",
    "memory_usage_pct",
    "io_wait_pct",
    "host_writes_mb",
    "nand_writes_mb",
    "thermal_throttling_events",
)

TELEMETRY_COLUMNS = ("run_id", "event_ts", "device_id", *DEVICE_ATTRIBUTES, *METRICS)

RAW_SCHEMA = StructType(
    [
        StructField(ROW_ID, LongType()),
        *(StructField(name, StringType()) for name in TELEMETRY_COLUMNS),
    ]
)

TYPED_SCHEMA = StructType(
    [
        StructField(ROW_ID, LongType()),
        StructField("run_id", StringType()),
        StructField("event_ts", TimestampType()),
        *(
            StructField(name, StringType())
            for name in ("device_id", *DEVICE_ATTRIBUTES)
        ),
        *(StructField(name, DoubleType()) for name in METRICS),
    ]
)

UPLOAD_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("content", StringType())]
)


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, deduplicated and in the given order."""
    available = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in available]


def require_columns(df: DataFrame, names: Iterable[str], hint: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``names``. ``hint`` suggests a fix."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"Missing columns {missing}: {hint}")


def reorder_feed_columns(df: DataFrame) -> DataFrame:
    """Put metadata columns first, followed by the telemetry columns in feed order."""
    metadata_columns = [name for name in df.columns if name not in TELEMETRY_COLUMNS]
    return df.select(
        *map(column, metadata_columns), *get_existing_columns(df, TELEMETRY_COLUMNS)
    )
