"""Deterministic fault injection at exact rates, for testing downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from drivegauge.functions import utc
from drivegauge.functions.draws import salt, ticket
from drivegauge.operators.blocks import assign_shuffled_positions
from drivegauge.operators.sampling import RowSampler
from drivegauge.operators.scenarios import (
    SCENARIOS,
    inject_scenarios_with_sampler,
    get_scenario_sample_specs,
)
from drivegauge.schema import (
    IS_COPY,
    METRICS,
    POSITION,
    ROW_ID,
    column,
    reorder_feed_columns,
    get_existing_columns,
)

# Fraction of each column's values to set to null, and fraction of rows to duplicate.
NULL_FRACTION = 0.06
DUPLICATE_FRACTION = 0.03


@dataclass(frozen=True)
class Fault:
    """Overwrites a fraction (``share``) of a column's rows with a single value from ``choices``."""

    kind: str
    column: str
    share: float
    choices: Sequence[str | None]


# Non-numeric strings to inject into numeric columns.
NON_NUMERIC_TOKENS = ("error", "N/A", "bad_data", "null", "")
NON_NUMERIC_FRACTION = 0.03

# Out-of-range numbers, invalid categories and a malformed timestamp, applied in this order.
VALUE_FAULTS = (
    Fault("impossible", "utilization_pct", 0.02, ["150"]),
    Fault("impossible", "latency_read_p99_ms", 0.02, ["-10"]),
    Fault("impossible", "read_iops", 0.02, ["9999999"]),
    Fault("impossible", "cpu_usage_pct", 0.02, ["200"]),
    Fault("impossible", "io_wait_pct", 0.02, ["-5"]),
    Fault("invalid", "device_name", 0.03, ["iphone??", "unknown", "", "123"]),
    Fault("invalid", "storage_tier", 0.03, ["999GB", "64TB", "unknown", ""]),
    Fault("invalid", "soc_model", 0.03, ["M9", "A99", "chip_x", ""]),
    Fault("unreadable", "event_ts", 0.02, ["not_a_timestamp"]),
)


def corrupt(df: DataFrame, seed: int = 42, row_key: str = ROW_ID) -> DataFrame:
    """Build dirty string-typed test data: inject incidents, nulls, bad values and duplicates.

    Rows are then put in random order. The result is the same as running each step separately, but
    the rows for all steps are sampled in one pass.
    """
    scenario_metrics = [metric for scenario in SCENARIOS for metric in scenario.ranges]
    columns = list(
        dict.fromkeys([*df.drop(row_key, "scenario").columns, *scenario_metrics])
    )
    null_faults = _null_faults(columns, NULL_FRACTION)
    value_faults = _value_faults(columns)
    sampler = RowSampler(df, seed, row_key)
    sample_specs = [
        *_fault_sample_specs(sampler, null_faults + value_faults),
        _duplicate_sample_spec(sampler, DUPLICATE_FRACTION),
    ]
    sampler.prepare(get_scenario_sample_specs(sampler) + sample_specs)

    with_nulls_df = _corrupt_cells(
        inject_scenarios_with_sampler(df, sampler).drop("scenario"),
        null_faults,
        sampler,
    )
    corrupted_df = reorder_feed_columns(
        _corrupt_cells(
            _cast_columns_to_string(with_nulls_df, row_key), value_faults, sampler
        )
    )
    return _duplicate_and_shuffle(corrupted_df, DUPLICATE_FRACTION, sampler)


def inject_nulls(
    df: DataFrame, seed: int = 42, share: float = NULL_FRACTION, row_key: str = ROW_ID
) -> DataFrame:
    """Set a fraction (``share``) of each column except ``row_key`` to null, independently."""
    return apply_faults(
        df, _null_faults(df.drop(row_key).columns, share), seed, row_key
    )


def inject_bad_values(
    df: DataFrame, seed: int = 42, row_key: str = ROW_ID
) -> DataFrame:
    """Cast to string, inject ``NON_NUMERIC_TOKENS`` into each metric, then apply ``VALUE_FAULTS``."""
    faults = _value_faults(df.columns)
    return reorder_feed_columns(
        apply_faults(_cast_columns_to_string(df, row_key), faults, seed, row_key)
    )


def apply_faults(
    df: DataFrame, faults: Sequence[Fault], seed: int = 42, row_key: str = ROW_ID
) -> DataFrame:
    """Apply faults in one projection. Each samples its own rows, and later faults take precedence.

    A column missing from ``df`` is added, and is null wherever no fault applies.
    """
    return _corrupt_cells(df, faults, RowSampler(df, seed, row_key))


def duplicate_and_shuffle(
    df: DataFrame,
    seed: int = 42,
    share: float = DUPLICATE_FRACTION,
    row_key: str = ROW_ID,
) -> DataFrame:
    """Duplicate a fraction (``share``) of the rows once, then number all rows in random order.

    Adds a contiguous, zero-based ``position`` and an ``is_copy`` flag. Duplicates keep the
    original ``row_key``.
    """
    return _duplicate_and_shuffle(df, share, RowSampler(df, seed, row_key))


def _null_faults(columns: Sequence[str], share: float) -> list[Fault]:
    return [Fault("missing", name, share, [None]) for name in columns]


def _value_faults(columns: Sequence[str]) -> list[Fault]:
    metrics = [name for name in METRICS if name in columns]
    non_numeric_faults = [
        Fault("unreadable", name, NON_NUMERIC_FRACTION, NON_NUMERIC_TOKENS)
        for name in metrics
    ]
    return [*non_numeric_faults, *VALUE_FAULTS]


def _fault_sample_specs(
    sampler: RowSampler, faults: Sequence[Fault]
) -> list[tuple[str, int]]:
    return [
        (f"{fault.kind} {fault.column}", sampler.at_least_one(fault.share))
        for fault in faults
    ]


def _duplicate_sample_spec(sampler: RowSampler, share: float) -> tuple[str, int]:
    return "copy", round(Fraction(str(share)) * sampler.rows)


def _corrupt_cells(
    df: DataFrame, faults: Sequence[Fault], sampler: RowSampler
) -> DataFrame:
    sample_specs = _fault_sample_specs(sampler, faults)
    column_exprs = {
        name: column(name)
        for name in get_existing_columns(df, (fault.column for fault in faults))
    }
    for fault, (sample_name, _), is_sampled in zip(
        faults, sample_specs, sampler.draw(sample_specs)
    ):
        value = fault.choices[salt(sampler.seed, sample_name) % len(fault.choices)]
        column_exprs[fault.column] = F.when(is_sampled, value).otherwise(
            column_exprs.get(fault.column)
        )
    return df.withColumns(column_exprs)


def _duplicate_and_shuffle(
    df: DataFrame, share: float, sampler: RowSampler
) -> DataFrame:
    seed, row_key = sampler.seed, sampler.row_key
    sample_name, duplicate_count = _duplicate_sample_spec(sampler, share)
    [is_sampled] = sampler.draw([(sample_name, duplicate_count)])
    copy_flags = F.when(is_sampled, F.lit([False, True])).otherwise(F.lit([False]))
    unique_key = [IS_COPY, row_key]
    shuffled_df = assign_shuffled_positions(
        df.withColumn(IS_COPY, F.explode(copy_flags)),
        draw=ticket(F.xxhash64(*unique_key), salt(seed, "shuffle")),
        tie_break=unique_key,
        name=POSITION,
        rows=sampler.rows + duplicate_count,
    )
    return shuffled_df.select(
        POSITION, row_key, IS_COPY, *map(column, df.drop(row_key).columns)
    )


def _cast_columns_to_string(df: DataFrame, row_key: str) -> DataFrame:
    return df.withColumns(
        {field.name: _cast_field_to_string(field) for field in df.drop(row_key).schema}
    )


def _cast_field_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.concat(utc.format_timestamp(column(field.name)), F.lit("+00:00"))
    return column(field.name).cast("string")
