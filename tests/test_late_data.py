from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drivegauge.plans.late_data import (
    CleanedReadings,
    DeviceDimension,
    HourlyTimeline,
    apply_delivery,
    filter_by_hours,
    count_rows_per_hour,
)
from drivegauge.schema import WRITE_LATENCY
from drivegauge.session import session_settings
from drivegauge.sources.tables import save_and_reload
from tests.support import at, make_raw_df, records, make_typed_df, values


def make_reading(device_id, seconds, latency="30", name=None):
    event_ts = None if seconds is None else at(seconds).isoformat()
    return {
        "device_id": device_id,
        "event_ts": event_ts,
        WRITE_LATENCY: latency,
        "device_name": name,
    }


@pytest.fixture
def main(spark):
    rows = [
        make_reading("a", 0),
        make_reading("b", 0, None),
        make_reading(None, 0),
        make_reading("a", 3600),
    ]
    return make_raw_df(spark, [*rows, make_reading("c", None)])


@pytest.fixture
def late(spark):
    duplicate_key_rows = [
        make_reading("a", 0, "99", "other"),
        make_reading("b", 0),
        make_reading(None, 0),
    ]
    return make_raw_df(
        spark,
        [
            *duplicate_key_rows,
            make_reading("c", 5, "90", "seen"),
            make_reading("d", 90_000),
        ],
    )


def test_merge_inserts_only_unseen_keys(spark, tmp_path, main, late):
    cleaned = CleanedReadings(spark, tmp_path)
    for delivery_df, source_name in [
        (main, "raw"),
        (late.union(late), "late"),
        (late, "late again"),
    ]:
        cleaned.merge(delivery_df, source_name)
    merged_rows = sorted(cleaned.read().select("source", "row_id").collect())
    assert merged_rows == [("late", 3), ("late", 4), ("raw", 0), ("raw", 2), ("raw", 3)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, main, late
):
    cleaned = CleanedReadings(spark, tmp_path)
    cleaned.merge(main, "raw")
    rows_before = records(cleaned.read(), "row_id")
    failing_expr = F.when(
        F.col("row_id") == 4, F.raise_error("lost the cluster")
    ).otherwise("x")
    with pytest.raises(Exception, match="lost the cluster"):
        cleaned.merge(late.repartition(2).withColumn("run_id", failing_expr), "late")
    assert records(cleaned.read(), "row_id") == rows_before
    cleaned.merge(late, "late")
    assert cleaned.read().count() == len(rows_before) + 2


def test_merge_and_refresh_prune_unaffected_date_partitions(spark, tmp_path, main):
    cleaned = CleanedReadings(spark, tmp_path / "cleaned")
    timeline = HourlyTimeline(spark, tmp_path / "timeline")
    cleaned.merge(main, "raw")
    timeline.refresh(cleaned, "raw")
    for part_file in (tmp_path / "cleaned").rglob("*.parquet"):
        part_file.write_text("junk made up for the test, on which any read fails")

    cleaned.merge(make_raw_df(spark, [make_reading("a", 90_000)]), "next day")
    timeline.refresh(cleaned, "next day")
    assert timeline.read().count() == 3


def test_hour_filter_is_pushed_down_within_date_partition(spark, tmp_path):
    cleaned = CleanedReadings(spark, tmp_path)
    day_df = make_raw_df(
        spark, [make_reading("a", i * 7919 % 8640 * 10) for i in range(8640)]
    )
    small_page_conf = {
        "parquet.page.row.count.limit": "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, small_page_conf):
        cleaned.merge(day_df, "raw")
        noon_df = cleaned.read(
            in_hours_of=make_typed_df(spark, [{"event_ts": at(12 * 3600)}])
        )
        assert len(noon_df.collect()) == 360
    scan = noon_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8640 / 4


def test_saved_readings_are_sorted_by_event_time(spark, tmp_path):
    unsorted_df = make_raw_df(
        spark, [make_reading("a", i * 79 % 500) for i in range(500)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        CleanedReadings(spark, tmp_path).merge(unsorted_df, "raw")
    [part_file] = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(part_file).read()["event_ts"].to_pylist() == [
        *map(at, range(500))
    ]


def test_filter_by_hours_handles_non_contiguous_hours_and_extreme_dates(
    spark, tmp_path
):
    extreme_timestamps = [
        datetime(year, 10, 10, tzinfo=UTC) for year in (1582, 1969, 1970, 9999)
    ]
    hour_boundaries = [
        at(3600 * hour + second) for hour in range(400) for second in (0, 3599.999999)
    ]
    df = make_typed_df(
        spark, [{"event_ts": ts} for ts in [*hour_boundaries, *extreme_timestamps]]
    )
    saved_df = save_and_reload(df, tmp_path / "readings")
    expected_df = saved_df.filter("row_id div 2 % 7 IN (0, 1, 3) OR row_id >= 800")
    assert values(
        filter_by_hours(saved_df, count_rows_per_hour(expected_df)), "row_id"
    ) == values(expected_df, "row_id")
    assert filter_by_hours(saved_df, []).isEmpty()


def test_apply_delivery_upserts_only_changed_rows(spark, tmp_path, main, late):
    main.write.parquet(str(tmp_path / "raw"))
    late.write.parquet(str(tmp_path / "late"))
    for source_name in ("raw", "late", "late"):
        apply_delivery(spark, tmp_path / source_name, tmp_path / "tables", source_name)

    devices = DeviceDimension(spark, tmp_path / "tables/dim_device")
    assert sorted(
        devices.read().select("device_id", "device_name", "change_type").collect()
    ) == [
        ("a", None, "unchanged"),
        ("b", None, "unchanged"),
        ("c", "seen", "updated"),
        ("d", None, "inserted"),
    ]
    assert devices.table.read_since(1).count() == 2

    timeline = HourlyTimeline(spark, tmp_path / "tables/timeline")
    assert [tuple(row.values()) for row in records(timeline.read(), "hour_bucket")] == [
        (at(0), 3, 1, 2, 1, 50.0, "updated"),
        (at(3600), 1, 0, 1, 0, 30.0, "unchanged"),
        (at(90_000), 1, 1, 1, 0, 30.0, "inserted"),
    ]
    assert timeline.table.read_since(1).filter("change_type = 'unchanged'").count() == 0
