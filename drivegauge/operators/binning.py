"""Refinable histograms for computing exact order statistics without a sort.

Spark's ``percentile`` holds every distinct value of a group in one task. Binning the values instead
allows map-side aggregation, and only the few relevant bins need refining. Each bin records its
minimum (``low``), maximum (``high``), count (``size``), mean (``centre``) and sum of squared
deviations (``m2``). Bins within a series never overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import finite_or_null

SERIES = "_series"
VALUE = "_value"

_COARSE_BITS = 8
_COARSE_LIMIT = 1e290


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of ``keys``, ``SERIES`` (column index) and ``VALUE`` (finite or null)."""
    exploded = F.posexplode(F.array(*columns).cast("array<double>")).alias(
        SERIES, VALUE
    )
    return df.select(*keys, exploded).withColumn(VALUE, finite_or_null(F.col(VALUE)))


def count_bins(values_df: DataFrame, keys: Sequence[str], bin_key: Column) -> DataFrame:
    """Aggregate bins by ``keys`` and ``bin_key``, which must be non-decreasing in ``VALUE``."""
    low = F.min(VALUE)
    high = F.max(VALUE)
    size = F.count(VALUE)
    return (
        values_df.groupBy(*keys, bin_key.alias("_cell"))
        .agg(
            low.alias("low"),
            high.alias("high"),
            size.alias("size"),
            F.when(low < high, F.avg(VALUE)).otherwise(low).alias("centre"),
            F.when(low < high, F.var_pop(VALUE) * size).otherwise(0.0).alias("m2"),
        )
        .drop("_cell")
    )


def coarse_cell() -> Column:
    """Return a coarse bin key: the value rounded to eight significant bits by Veltkamp splitting.

    This needs no prior value range and is robust to outliers. Relative bin width is under 1%, so a
    metric spans a few thousand bins and the full range of doubles about half a million.
    """
    value = F.col(VALUE)
    clamped = F.when(
        F.abs(value) > _COARSE_LIMIT, F.signum(value) * _COARSE_LIMIT
    ).otherwise(value)
    scaled = clamped * (2.0 ** (53 - _COARSE_BITS) + 1)
    return scaled - (scaled - clamped)


def fine_cell(low: Column, high: Column, size: Column, fanout: int) -> Column:
    """Return a sub-bin key: the value if ``size <= fanout``, else its equal-width bucket index."""
    value = F.col(VALUE)
    return F.when(size <= fanout, value).otherwise(
        F.floor((value - low) / (high - low) * fanout)
    )
