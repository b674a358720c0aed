"""Incrementally update tables with late-arriving data, at a cost that scales with the delivery size.

Each update is committed as a single increment, and applying a delivery is idempotent.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.functions import utc
from drivegauge.functions.numeric import exceeds
from drivegauge.operators import cleaning, joins
from drivegauge.operators.coercion import coerce
from drivegauge.operators.root_cause import SLOW_WRITE_THRESHOLD_MS
from drivegauge.operators.star import get_first_device_readings
from drivegauge.schema import READING_KEY, ROW_ID, WRITE_LATENCY
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.increments import AppendTable, UpsertTable

MAIN_SOURCE = "raw"

_BYTES_PER_HASH = 16
# Maximum number of time ranges pushed down to a scan for data skipping.
_MAX_SCAN_RANGES = 32


def apply_delivery(spark: SparkSession, source: str, output: str, name: str) -> None:
    """Merge a delivery into the cleaned readings, device dimension and timeline in ``output``.

    The first delivery creates the tables. An interrupted job can be completed by rerunning it.
    """
    delivery_df = read_feed(spark, source)
    cleaned_readings = CleanedReadings(spark, files.join(output, "cleaned"))
    cleaned_readings.merge(delivery_df, name)
    HourlyTimeline(spark, files.join(output, "timeline")).refresh(
        cleaned_readings, name
    )
    DeviceDimension(spark, files.join(output, "dim_device")).upsert(delivery_df)


class CleanedReadings:
    """An incremental table equivalent to running ``clean`` on all deliveries in arrival order.

    The first row for each key is stored even if its write latency is missing. Such rows are
    filtered out on read but still used to deduplicate later deliveries, matching a full refresh.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark,
            path,
            partition_by=["source", "event_date"],
            sort_by=["event_date", "event_ts"],
        )

    def merge(self, delivery_df: DataFrame, source: str) -> None:
        """Append the delivery's rows that have new keys, tagged with ``source``."""
        typed_df = coerce(delivery_df)
        if self.table.increments():
            hourly_counts = count_rows_per_hour(typed_df)
            new_df = get_new_key_records(
                typed_df, self._saved_on_days_of(hourly_counts), hourly_counts
            )
        else:
            new_df = cleaning.deduplicate_readings(typed_df)
        self.table.write(
            new_df.select(F.lit(source).alias("source"), "*", _event_date())
        )

    def read(self, in_hours_of: DataFrame | None = None) -> DataFrame:
        """Return cleaned rows with ``source``, optionally limited to the hours in ``in_hours_of``."""
        if in_hours_of is None:
            readings_df = self.table.read()
        else:
            hourly_counts = count_rows_per_hour(in_hours_of)
            readings_df = filter_by_hours(
                self._saved_on_days_of(hourly_counts), hourly_counts
            )
        return cleaning.drop_incomplete(readings_df).drop("event_date")

    def _saved_on_days_of(self, hours: Iterable[int]) -> DataFrame:
        # Filtering on literals guarantees partition pruning; a join does not.
        days = sorted({hour // 24 for hour in hours})
        return self.table.read().filter(F.unix_date("event_date").isin(days))


def epoch_hour() -> Column:
    """Return ``event_ts`` as whole hours since the Unix epoch."""
    return utc.floor_div(F.unix_micros("event_ts"), utc.MICROS_PER_HOUR)


def count_rows_per_hour(df: DataFrame) -> dict[int, int]:
    """Count readings per ``epoch_hour``. The collected result is bounded by the data's time span."""
    return dict(df.groupBy(epoch_hour().alias("hour")).count().dropna().collect())


def filter_by_hours(df: DataFrame, hours: Iterable[int]) -> DataFrame:
    """Return the readings whose ``epoch_hour`` is in ``hours``.

    Time ranges covering the hours are pushed down to the scan to skip other row groups and pages.
    """
    hours = sorted(hours)
    event_ts = F.col("event_ts")
    # Spark may rebase ancient timestamp bounds between calendars, so read everything before 1970.
    in_ranges = event_ts < _epoch_hour_to_timestamp(0)
    for first, last in _get_covering_ranges([hour for hour in hours if hour >= 0]):
        in_ranges |= (event_ts >= _epoch_hour_to_timestamp(first)) & (
            event_ts < _epoch_hour_to_timestamp(last + 1)
        )
    return (
        add_hour_flag(df.filter(in_ranges), hours, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )


def add_hour_flag(df: DataFrame, hours: Iterable[int], name: str) -> DataFrame:
    """Add a boolean column ``name`` that is true when the row's ``epoch_hour`` is in ``hours``."""
    hour_literals = ", ".join(f"{hour}L" for hour in hours) or "NULL"
    with_hour_df = df.withColumn("_hour", epoch_hour())
    return with_hour_df.withColumn(name, F.expr(f"_hour IN ({hour_literals})")).drop(
        "_hour"
    )


def get_new_key_records(
    delivery_df: DataFrame, existing_df: DataFrame, hourly_counts: Mapping[int, int]
) -> DataFrame:
    """Deduplicate a typed delivery and return the rows whose keys are not in ``existing_df``.

    ``hourly_counts`` is the delivery's ``count_rows_per_hour`` result. Only existing keys in those
    hours are checked. If the delivery's key hashes fit in a broadcast, only matching existing keys
    are shuffled, so the cost of a small delivery does not grow with the table.
    """
    existing_keys_df = filter_by_hours(existing_df.select(*READING_KEY), hourly_counts)
    if sum(hourly_counts.values()) * _BYTES_PER_HASH <= joins.BROADCAST_BYTES:
        key_hash = F.xxhash64(*READING_KEY)
        incoming_hashes_df = F.broadcast(
            delivery_df.dropna(subset="event_ts").select(key_hash.alias("offered"))
        )
        existing_keys_df = existing_keys_df.join(
            incoming_hashes_df, key_hash == F.col("offered"), "left_semi"
        )
    # Existing keys sort first, so one shuffle deduplicates both within and across deliveries.
    sort_key = F.struct(F.isnull(ROW_ID).alias("unnumbered"), ROW_ID)
    combined_df = delivery_df.withColumn("_turn", sort_key).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    return (
        cleaning.deduplicate_readings(combined_df, "_turn")
        .filter(F.isnotnull("_turn"))
        .drop("_turn")
    )


class DeviceDimension:
    """The device dimension table, with each device's ``first_event_ts`` and ``change_type``.

    ``change_type`` records the most recent change to a device (``inserted`` or ``updated``), or
    ``unchanged`` if the row has not changed since the initial load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, "device_id")

    def upsert(self, delivery_df: DataFrame) -> None:
        """Insert new devices, and update existing ones when the delivery has an earlier reading."""
        candidates_df = get_first_device_readings(coerce(delivery_df))
        if not self.table.increments():
            self.table.write(
                candidates_df.withColumn("change_type", F.lit("unchanged"))
            )
            return
        existing_df = self.read().select(
            "device_id", F.struct("first_event_ts").alias("known")
        )
        incoming_ts = F.col("first_event_ts")
        existing_ts = F.col("known.first_event_ts")
        is_earlier = incoming_ts.isNotNull() & (
            existing_ts.isNull() | (incoming_ts < existing_ts)
        )
        change_type = F.when(F.isnull("known"), "inserted").when(is_earlier, "updated")
        changed_df = (
            candidates_df.join(existing_df, "device_id", "left")
            .withColumn("change_type", change_type)
            .filter(F.isnotnull("change_type"))
        )
        self.table.write(changed_df.drop("known"))

    def read(self) -> DataFrame:
        """Return one row per device."""
        return self.table.read()


class HourlyTimeline:
    """An hourly summary table of ``CleanedReadings``. Rows not from ``main_source`` count as late."""

    def __init__(self, spark: SparkSession, path: str, main_source: str = MAIN_SOURCE):
        self.table = UpsertTable(spark, path, "hour_bucket")
        self.main_source = main_source

    def refresh(self, cleaned_readings: CleanedReadings, source: str) -> None:
        """Recompute the hours in which ``source`` has rows. The first refresh builds all hours.

        Distinct device counts are not additive, so these hours are re-aggregated from their readings.
        """
        if not self.table.increments():
            self.table.write(self._summarise(cleaned_readings.read()))
            return
        source_df = cleaned_readings.read().filter(F.col("source") == source)
        self.table.write(self._summarise(cleaned_readings.read(in_hours_of=source_df)))

    def read(self) -> DataFrame:
        """Return one row per UTC hour that has readings."""
        return self.table.read()

    def _summarise(self, df: DataFrame) -> DataFrame:
        late_count = F.col("late_rows")
        change_type = F.when(late_count == 0, "unchanged").when(
            late_count == F.col("row_count"), "inserted"
        )
        return (
            df.groupBy(_hour_bucket())
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.col("source") != self.main_source).alias("late_rows"),
                F.count_distinct("device_id").alias("device_count"),
                F.count_if(exceeds(WRITE_LATENCY, SLOW_WRITE_THRESHOLD_MS)).alias(
                    "slow_rows"
                ),
                F.avg(WRITE_LATENCY).alias("mean_latency"),
            )
            .withColumn("change_type", change_type.otherwise("updated"))
        )


def _get_covering_ranges(hours: Sequence[int]) -> list[tuple[int, int]]:
    """Cover sorted hours with up to ``_MAX_SCAN_RANGES`` inclusive ranges, split at the largest gaps."""
    gaps = [(before, after) for before, after in pairwise(hours) if after - before > 1]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    bounds = sorted(
        [*hours[:1], *(hour for gap in largest_gaps for hour in gap), *hours[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _epoch_hour_to_timestamp(hour: int) -> Column:
    return F.timestamp_micros(F.lit(hour * utc.MICROS_PER_HOUR))


def _event_date() -> Column:
    return utc.to_date("event_ts").alias("event_date")


def _hour_bucket() -> Column:
    return utc.truncate_to_hour("event_ts").alias("hour_bucket")
