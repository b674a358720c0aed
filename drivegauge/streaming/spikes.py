"""Streaming detection of write latency spikes against each device's rolling mean."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from drivegauge.functions.numeric import exceeds
from drivegauge.operators.coercion import coerce
from drivegauge.operators.joins import lookup_join
from drivegauge.operators.rolling import DEVICE_BY_ARRIVAL, add_rolling
from drivegauge.operators.timeseries import SPIKE_MULTIPLIER
from drivegauge.schema import ROW_ID, WRITE_LATENCY
from drivegauge.sources import files
from drivegauge.sources.increments import AppendTable
from drivegauge.sources.scratch import temporary
from drivegauge.sources.tables import save_and_reload, write_table
from drivegauge.streaming.job import StreamJob, make_idempotent_batch_writer

# Number of batches between history snapshots. Must not change while an output folder is in use.
SNAPSHOT_EVERY = 8

_COLUMNS = [ROW_ID, "device_id", WRITE_LATENCY]


class DeviceSpikes(StreamJob):
    """Appends every reading that has a device id, with its rolling mean latency and spike flag.

    Row ids must increase across batches. Keyed streaming state would cause skew by sending all of a
    high-volume device's rows to one task. Instead, the latest readings of the batch's devices are
    prepended to it, and it uses the same evenly partitioned window as a batch job. Those readings
    come from a periodic snapshot plus the tails (latest rows per device) of subsequent batches,
    each written once.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = AppendTable(spark, self.table_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = coerce(stream_df.select(_COLUMNS)).filter(F.isnotnull("device_id"))
        return valid_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(self.table, self._append)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, batch_df: DataFrame) -> None:
        batch_id = self.table.increments()
        snapshot_id, batches_since_snapshot = divmod(batch_id, SNAPSHOT_EVERY)
        if snapshot_id > 0 and batches_since_snapshot == 0:
            self._take_snapshot(snapshot_id, batch_df.schema)
        tail_df = save_and_reload(
            _get_latest_readings(batch_df), self._tail_path(batch_id)
        )

        readings_df = batch_df.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            history_df = self._history(snapshot_id, batch_id, batch_df.schema)
            devices_df = tail_df.select("device_id").distinct()
            lookback_df = _get_latest_readings(
                lookup_join(history_df, devices_df, ["device_id"], ROW_ID, how="inner")
            )
            readings_df = readings_df.union(
                lookback_df.withColumn("is_new", F.lit(False))
            )
        with temporary(readings_df, "frames") as materialized_df:
            self.table.write(_flag_spikes_in_new_rows(materialized_df))

    def _take_snapshot(self, snapshot_id: int, schema: StructType) -> None:
        """Compact the previous snapshot and later tails. Inactive devices are copied unchanged."""
        batch_id = snapshot_id * SNAPSHOT_EVERY
        history_df = self._history(snapshot_id - 1, batch_id, schema)
        tails_df = self.spark.read.schema(schema).parquet(
            *self._tail_paths(snapshot_id - 1, batch_id)
        )
        active_devices_df = tails_df.select(
            "device_id", F.lit(True).alias("heard")
        ).distinct()
        with temporary(active_devices_df, "devices") as devices_df:
            flagged_df = lookup_join(
                history_df, devices_df, ["device_id"], spread_by=ROW_ID
            )
            inactive_df = flagged_df.filter(F.isnull("heard")).select(_COLUMNS)
            snapshot_df = inactive_df.union(
                _get_latest_readings(flagged_df.filter("heard"))
            )
            write_table(snapshot_df, self._snapshot_path(snapshot_id))

    def _history(
        self, snapshot_id: int, batch_id: int, schema: StructType
    ) -> DataFrame:
        """Read a snapshot and later tails: at least each device's last rows before ``batch_id``."""
        snapshot_paths = [self._snapshot_path(snapshot_id)] if snapshot_id > 0 else []
        paths = [*snapshot_paths, *self._tail_paths(snapshot_id, batch_id)]
        return self.spark.read.schema(schema).parquet(*paths)

    def _tail_paths(self, snapshot_id: int, batch_id: int) -> list[str]:
        return [
            self._tail_path(prior_id)
            for prior_id in range(snapshot_id * SNAPSHOT_EVERY, batch_id)
        ]

    def _snapshot_path(self, snapshot_id: int) -> str:
        """Return one of two alternating paths, so retries can still read the previous snapshot."""
        return files.join(self.output, "history", str(snapshot_id % 2))

    def _tail_path(self, batch_id: int) -> str:
        """Return a rotating path. Tails are retained for one snapshot interval after compaction."""
        return files.join(self.output, "tails", str(batch_id % (2 * SNAPSHOT_EVERY)))


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("device_id").orderBy(F.desc(ROW_ID))
    )
    in_lookback = F.col("age") < DEVICE_BY_ARRIVAL.rows
    return (
        readings_df.withColumn("age", recency_rank).filter(in_lookback).select(_COLUMNS)
    )


def _flag_spikes_in_new_rows(readings_df: DataFrame) -> DataFrame:
    mean_col = "rolling_mean_latency"
    return (
        add_rolling(readings_df, DEVICE_BY_ARRIVAL, {mean_col: ("mean", WRITE_LATENCY)})
        .filter("is_new")
        .drop("is_new")
        .withColumn(
            "latency_spike", exceeds(WRITE_LATENCY, SPIKE_MULTIPLIER * F.col(mean_col))
        )
    )
