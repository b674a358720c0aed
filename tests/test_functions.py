import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from drivegauge.functions import utc
from drivegauge.functions.draws import ticket, uniform
from drivegauge.functions.numeric import safe_divide, rounded_percent
from drivegauge.functions.parsing import parse_csv_fields
from drivegauge.operators.coercion import coerce
from drivegauge.sources.tables import create_local_dataframe
from tests.support import make_raw_df, records, make_typed_df, values


def test_numbers_are_parsed_strictly(spark):
    valid = {
        "30": 30.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "6.2E+02": 620.0,
        "1e-999": 0.0,
    }
    # Synthetic malformed values.
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "1_000",
        "3,5",
        "0x1p3",
        "４２",
    ]
    invalid += ["1\n", "\t1", "1 2", "9" * 50_000 + "x"]
    df = make_raw_df(spark, [{"read_iops": text} for text in [*valid, *invalid]])
    assert values(coerce(df), "read_iops") == [*valid.values(), *[None] * len(invalid)]


def test_timestamps_are_parsed_strictly_and_default_to_utc(spark):
    valid = {
        "2024-12-05T10:15:00.123456+00:00": datetime(
            2024, 12, 5, 10, 15, 0, 123456, UTC
        ),
        "2024-12-05 10:15:00.5": datetime(2024, 12, 5, 10, 15, 0, 500000, UTC),
        "2024-12-05T10:15:00-08:00": datetime(2024, 12, 5, 18, 15, tzinfo=UTC),
        "2024-12-05T18:00:00+18:00": datetime(2024, 12, 5, tzinfo=UTC),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10, tzinfo=UTC),
    }
    invalid = [
        "2024",
        "2024-12-05",
        "2023-02-29T00:00:00",
        "2024-12-05T24:00:00",
        "0000-01-01 00:00:00",
        "2024-12-05T10:15:60",
        "2024-12-05T10:15:00+18:01",
        "2024-12-05T10:15:00Z\n",
    ]
    df = make_raw_df(spark, [{"event_ts": text} for text in [*valid, *invalid]])
    assert values(coerce(df), "event_ts") == [*valid.values(), *[None] * len(invalid)]


def test_coerce_nulls_only_non_finite_values_in_typed_input(spark):
    df = make_typed_df(
        spark, [{"read_iops": v} for v in (math.nan, math.inf, -math.inf, -7.0)]
    )
    assert values(coerce(df), "read_iops") == [None, None, None, -7.0]


def test_coerce_casts_integers_and_timestamp_ntz(spark):
    df = spark.sql(
        "SELECT 3 AS read_iops, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS event_ts"
    )
    assert records(coerce(df)) == [
        {"read_iops": 3.0, "event_ts": datetime(2024, 3, 10, 2, 30, tzinfo=UTC)}
    ]


def test_safe_divide_returns_null_for_non_finite_results(spark):
    cases = [(1, 0), (0, 0), (None, 1), (1e308, 1e-9), (1, 4)]
    df = create_local_dataframe(spark, cases, "a double, b double")
    assert [row[0] for row in df.select(safe_divide("a", "b")).collect()] == [
        None
    ] * 4 + [0.25]


@pytest.mark.parametrize(
    ("part", "whole", "pct"), [(1, 800, 0.12), (3, 800, 0.38), (1, 0, None)]
)
def test_percentages_round_half_to_even(spark, part, whole, pct):
    assert (
        spark.range(1).select(rounded_percent(F.lit(part), F.lit(whole))).first()[0]
        == pct
    )


def test_date_parts_use_utc_for_pre_epoch_timestamps(spark):
    df = make_typed_df(
        spark, [{"event_ts": datetime(1969, 12, 31, 23, 59, 59, 999990, UTC)}]
    )
    date_parts_df = df.select(
        utc.truncate_to_hour("event_ts").alias("start"),
        utc.hour_of_day("event_ts").alias("hour"),
        utc.to_date("event_ts").alias("date"),
        utc.day_name(utc.to_date("event_ts")).alias("day"),
        utc.format_timestamp("event_ts").alias("text"),
    )
    assert records(date_parts_df) == [
        {
            "start": datetime(1969, 12, 31, 23, tzinfo=UTC),
            "hour": 23,
            "date": date(1969, 12, 31),
            "day": "Wednesday",
            "text": "1969-12-31 23:59:59.99999",
        }
    ]


def test_csv_fields_are_unquoted_and_not_trimmed(spark):
    cases = {
        "a,, b,": ["a", "", " b", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        '"' + 'x""' * 20_000 + '",y': ['x"' * 20_000, "y"],
    }
    df = create_local_dataframe(spark, [(line,) for line in cases], "line string")
    assert [row[0] for row in df.select(parse_csv_fields(F.col("line"))).collect()] == [
        *cases.values()
    ]


def test_random_draws_are_uniform_distinct_and_independent(spark):
    first_draw = uniform(F.col("id"), 1, "first")
    second_draw = uniform(F.col("id"), 1, "second")
    mean, correlation, distinct_count = (
        spark.range(50_000)
        .agg(
            F.avg(first_draw),
            F.corr(first_draw, second_draw),
            F.count_distinct(ticket(F.col("id"), 1)),
        )
        .first()
    )
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.02
    assert distinct_count == 50_000
