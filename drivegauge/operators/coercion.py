"""Type coercion for the input feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, TimestampType

from drivegauge.schema import METRICS
from drivegauge.sources.tables import cast_columns


def coerce(df: DataFrame, numeric_columns: Iterable[str] = METRICS) -> DataFrame:
    """Cast metrics to finite doubles and ``event_ts`` to a timestamp, or to null on failure.

    Accepts string or typed columns and skips missing ones. Out-of-range values are preserved. The
    other operators expect coerced input, in which null is the only representation of a missing
    value.
    """
    types = dict.fromkeys(numeric_columns, DoubleType()) | {"event_ts": TimestampType()}
    return cast_columns(df, types)
