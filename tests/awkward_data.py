"""Edge-case dataset generator. All values, including malformed text, are synthetic test data.

Keys are skewed: a third of the readings share one device, a third one timestamp and a third one run.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from drivegauge.schema import (
    METRICS,
    RAW_SCHEMA,
    TELEMETRY_COLUMNS,
    TYPED_SCHEMA,
    UPLOAD_SCHEMA,
)
from tests.support import at

EDGE_CASE_STRINGS = [None, "", " ", "N/A", "None", " M1", "m1", 'a "b", c', "x" * 3000]
EDGE_CASE_STRINGS += ["\u00e9", "e\u0301", "\U0001f600", "\uff5e"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.5,
    20.0,
    80.0,
    85.0,
    100.0,
    255.0,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "ERR",
    "3,5",
    "12f",
    "0x1F",
    "４２",
    "1e999",
    ".5",
    "5.",
    " +7e0 ",
    "\t3",
    ".",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1582, 10, 10, 12, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC),
    datetime(2000, 1, 1, tzinfo=UTC),
    datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2088, 12, 31, 23, 30, tzinfo=UTC),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "2024",
    "2024-02-30T10:00:00Z",
    "2024-12-01T24:00:00",
    "2024-12-01T23:59:60",
    "0000-01-01 00:00:00",
    "2024-12-01T00:00:00+18:01",
    "2024-12-01T00:00:00.1234567Z",
    " 2024-12-01T00:00:00Z",
]
SYSTEM_METRICS = ["cpu_usage_pct", "memory_usage_pct", "io_wait_pct"]


def write_dataset(output_dir: Path, rows: int) -> str:
    """Write all six tables, with ``rows`` readings in the main ones, and return the output path."""
    rng = random.Random(7)
    raw_rows = [
        _to_raw_reading(rng, reading) for reading in _generate_readings(rng, rows)
    ]
    late_rows = [
        _to_raw_reading(rng, reading)
        for reading in _generate_readings(rng, rows // 4, devices=90)
    ]
    valid_rows = [
        {"row_id": 3 * index, **_generate_valid_reading(rng, index)}
        for index in range(rows // 2)
    ]
    run_columns = [
        "run_id",
        "device_group",
        "firmware_version",
        "ssd_model",
        "test_type",
        "status",
    ]
    runs = [
        {name: rng.choice([None, "", "a", "b"]) for name in run_columns}
        | {
            "run_id": f"run{index}",
            "started_at": at(0),
            "ended_at": rng.choice([None, at(9000)]),
        }
        for index in range(min(rows, 15))
    ]
    timestamp_type = pa.timestamp("us", "UTC")
    run_schema = [(name, pa.string()) for name in run_columns]
    run_schema += [("started_at", timestamp_type), ("ended_at", timestamp_type)]
    typed_schema = to_arrow_schema(TYPED_SCHEMA)
    raw_schema = to_arrow_schema(RAW_SCHEMA)
    tables = {
        "telemetry_raw": pa.Table.from_pylist(raw_rows, raw_schema),
        "telemetry_late": pa.Table.from_pylist(
            late_rows + late_rows[: rows // 40], raw_schema
        ),
        "telemetry_typed": pa.Table.from_pylist(
            _generate_readings(rng, rows), typed_schema
        ),
        "bench_metrics": pa.Table.from_pylist(valid_rows, typed_schema).drop_columns(
            SYSTEM_METRICS
        ),
        "telemetry_files": pa.Table.from_pylist(
            _build_uploads(raw_rows), to_arrow_schema(UPLOAD_SCHEMA)
        ),
        "test_runs": pa.Table.from_pylist(runs, pa.schema(run_schema)),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_valid_reading(rng: random.Random, index: int, devices: int = 60) -> dict:
    return {
        "run_id": f"run{0 if rng.random() < 1 / 3 else rng.randrange(20)}",
        "event_ts": at(7 * index),
        "device_id": f"d{0 if rng.random() < 1 / 3 else rng.randrange(devices)}",
        "device_name": rng.choice(["Alpha", "Beta"]),
        "storage_tier": rng.choice(["128GB", "1TB"]),
        "soc_model": rng.choice(["A15", "M2"]),
        **{name: rng.uniform(1, 100) for name in METRICS},
        "read_iops": rng.lognormvariate(6, 1),
        "latency_write_p99_ms": rng.uniform(20, 40),
        "io_wait_pct": rng.uniform(0, 32),
        "thermal_throttling_events": 0.1,
    }


def _generate_readings(rng: random.Random, rows: int, devices: int = 60) -> list[dict]:
    readings = []
    for index in range(rows):
        reading = _generate_valid_reading(rng, index, devices)
        seconds = (
            0
            if rng.random() < 1 / 3
            else 5 * rng.randrange(2500) + rng.choice([0, 0, 1e-6])
        )
        reading |= {
            "event_ts": at(seconds),
            "latency_write_p99_ms": rng.lognormvariate(4.1, 0.6),
        }
        for name in TELEMETRY_COLUMNS:
            if rng.random() < 0.08:
                edge_cases = EDGE_CASE_NUMBERS if name in METRICS else EDGE_CASE_STRINGS
                edge_cases = EDGE_CASE_TIMESTAMPS if name == "event_ts" else edge_cases
                reading[name] = rng.choice(edge_cases)
        readings.append(readings[0] if readings and rng.random() < 0.1 else reading)
    row_ids = rng.sample(range(-30_000, 30_000), rows)
    return [{"row_id": row_id, **reading} for row_id, reading in zip(row_ids, readings)]


def _to_raw_reading(rng: random.Random, reading: dict) -> dict:
    raw_reading = dict(reading)
    for name in METRICS:
        if reading[name] is not None:
            raw_reading[name] = (
                rng.choice(EDGE_CASE_NUMERIC_STRINGS)
                if rng.random() < 0.03
                else repr(reading[name])
            )
    if (event_ts := reading["event_ts"]) is not None:
        timestamp_strings = [
            event_ts.isoformat(),
            event_ts.isoformat().replace("+00:00", "Z"),
            event_ts.replace(tzinfo=None).isoformat(" "),
            event_ts.astimezone(timezone(timedelta(hours=-9, minutes=-30))).isoformat(),
        ]
        raw_reading["event_ts"] = rng.choice(
            EDGE_CASE_TIMESTAMP_STRINGS if rng.random() < 0.03 else timestamp_strings
        )
    return raw_reading


def _build_uploads(raw_rows: list[dict]) -> list[dict]:
    if not raw_rows:
        return []
    default_header = list(TELEMETRY_COLUMNS)
    contents = {
        "large.csv": _to_csv(raw_rows[:500], default_header),
        "large again+1.csv": _to_csv(raw_rows[:500], default_header),
        "windows.csv": "\r\n\n"
        + _to_csv(raw_rows[500:600], default_header[::-1], "\r\n").rstrip("\r\n"),
        "narrow.csv": _to_csv(
            raw_rows[600:700], ["event_ts", "soc_model", "host_writes_mb"]
        ),
        "extra.csv": _to_csv(
            raw_rows[700:800],
            ["note", *default_header[:-2], "row_id", "SoC_Model", 'a,"b"'],
        ),
        "ragged.csv": (
            '"device_id",read_iops,note\n\nd1\nd1,1,x,y\n  \nd1,1,"x,y"\nd1,1.0,"x,y"\n,,,\n'
        ),
        "bare header.csv": "device_id\n",
        "blank.csv": "\n\n",
        "empty.csv": "",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _to_csv(rows: list[dict], header: list[str], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()
