"""Exact-size sampling expressed as filter predicates (bottom-k sampling).

Each row key is hashed, and a sample of size ``k`` is the rows with the ``k`` smallest hashes, so
only the ``k``-th hash is needed as a threshold. Hashes are uniform, so it lies in a narrow range
known in advance: one pass over the key column counts the hashes below the range and sorts the few
inside it, for any number of samples at once. The table itself is never sorted or shuffled.
"""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.draws import salt, ticket
from drivegauge.functions.reshape import literal_array
from drivegauge.schema import ROW_ID, require_columns

_MIN_HASH = -(1 << 63)
_HASH_SPACE_SIZE = 1 << 64


class RowSampler:
    """Draws uniform samples, without replacement, from a table with a unique integer ``row_key``.

    Samples with different purposes are independent; those with the same purpose are nested. The
    same seed selects the same rows regardless of partitioning or row order.
    """

    def __init__(self, df: DataFrame, seed: int, row_key: str = ROW_ID):
        require_columns(df, [row_key], "samples are tied to a unique integer column")
        self.seed = seed
        self.row_key = row_key
        self.rows = df.count()
        self._keys = df.select(row_key)
        self._known: dict[tuple[str, int], int] = {}

    def at_least_one(self, fraction: float) -> int:
        """Convert a fraction to a sample size, rounded down but at least 1 if it is nonzero."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"A share must lie in 0..1, not {fraction}")
        return (
            max(math.floor(Fraction(str(fraction)) * self.rows), 1) if fraction else 0
        )

    def prepare(self, sample_specs: Iterable[tuple[str, int]]) -> None:
        """Compute hash thresholds in a single pass and cache them for later ``draw`` calls."""
        partial_specs = {spec for spec in sample_specs if 0 < spec[1] < self.rows}
        self._known |= self._last_tickets(partial_specs - self._known.keys())

    def draw(self, sample_specs: Iterable[tuple[str, int]]) -> list[Column]:
        """Return a predicate per ``(purpose, size)`` matching ``size`` rows, or all if fewer."""
        sample_specs = list(sample_specs)
        self.prepare(sample_specs)
        return [
            (
                ticket(F.col(self.row_key), salt(self.seed, purpose))
                <= self._known[purpose, size]
                if (purpose, size) in self._known
                else F.lit(size > 0)
            )
            for purpose, size in sample_specs
        ]

    def _last_tickets(
        self, sample_specs: set[tuple[str, int]]
    ) -> dict[tuple[str, int], int]:
        if not sample_specs:
            return {}
        sorted_specs = sorted(sample_specs)
        hash_ranges = [
            {
                "pick": i,
                "salt": salt(self.seed, purpose),
                "size": size,
                **self._band(size),
            }
            for i, (purpose, size) in enumerate(sorted_specs)
        ]
        range_schema = (
            "struct<pick: int, salt: long, size: long, low: long, high: long>"
        )
        row_hash, low = F.col("ticket"), F.col("low")
        hashes_in_range = F.sort_array(
            F.collect_list(F.when(row_hash >= low, row_hash))
        )
        threshold_index = F.max("size") - F.count_if(row_hash < low) - 1
        thresholds = dict(
            self._keys.select(
                self.row_key, F.inline(literal_array(hash_ranges, range_schema))
            )
            .withColumn("ticket", ticket(F.col(self.row_key), F.col("salt")))
            .filter(row_hash <= F.col("high"))
            .groupBy("pick")
            .agg(F.get(hashes_in_range, threshold_index.try_cast("int")))
            .collect()
        )
        if any(thresholds.get(i) is None for i in range(len(sorted_specs))):
            raise ValueError(
                f"Cannot draw an exact sample: {self.row_key} is not unique"
            )
        return {spec: thresholds[i] for i, spec in enumerate(sorted_specs)}

    def _band(self, size: int) -> dict[str, int]:
        """Return the range within ten standard deviations of the expected ``size``-th hash."""
        margin = 10 * math.isqrt(size) + 50
        low, high = (
            rank * _HASH_SPACE_SIZE // self.rows
            for rank in (size - margin, size + margin)
        )
        return {
            "low": _MIN_HASH + max(low, 0),
            "high": _MIN_HASH + min(high, _HASH_SPACE_SIZE - 1),
        }
