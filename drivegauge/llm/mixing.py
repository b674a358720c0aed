"""Mix sources to target weights using hash-based sampling.

Every document has a deterministic pseudorandom sampling key, ``ticket``. Each source is repeated
for as many full epochs as its target allows, plus a partial epoch of the documents whose key is
below a threshold. The threshold comes from histograms of size by source and key, so no document is
sorted or shuffled, and a source of any size adds only one histogram per task. Thresholds increase
with the budget, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.functions.reshape import literal_array
from drivegauge.llm.frames import WORD, sanitize_text
from drivegauge.operators.blocks import BLOCK, ascending, partition_ordered_blocks
from drivegauge.operators.joins import lookup_join
from drivegauge.schema import column
from drivegauge.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_TICKET_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name. ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")

    def with_weights(sources: DataFrame) -> DataFrame:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), weights[name]) for name in weights
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(default)).cast("double")
        )

    return with_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin.

    Sources are ordered by code point, nulls last.
    """
    if not cycle or min(cycle) < 0:
        raise ValueError("A cycle needs at least one weight, and none can be negative")

    def with_weights(sources: DataFrame) -> DataFrame:
        blocks = partition_ordered_blocks(sources, ["source"])
        block_sizes = dict(blocks.groupBy(BLOCK).count().collect())
        offsets = list(
            accumulate(
                (block_sizes[block] for block in range(len(block_sizes))), initial=0
            )
        )
        block_row_number = F.row_number().over(
            Window.partitionBy(BLOCK).orderBy(*ascending(["source"]))
        )
        cycle_idx = (
            F.get(literal_array(offsets, "long"), BLOCK) + block_row_number - 1
        ) % len(cycle)
        weight = F.get(literal_array(list(cycle), "double"), cycle_idx.cast("int"))
        return blocks.select(*sources.columns, weight.alias("weight"))

    return with_weights


def with_sampling_keys(
    docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``size`` (word count) and ``ticket`` (a sampling key hashed from the seed, id and text).

    To mix by another measure, such as tokens, replace ``size``. Null text has size 0. Rows with
    the same id and text, including nulls, share a key and so are sampled equally often.
    """
    text = sanitize_text(text_col)
    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(id_col), text), 64 - _TICKET_BITS
    )
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    return docs.withColumns({"size": size, "ticket": sampling_key})


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for one or more budgets.

    Attributes:
        quotas: One row per ``source`` and ``budget``, with ``source_size``, ``target``, the number
            of full ``epochs`` in that target and the sampling ``threshold`` for the remainder.
        budgets: The budgets covered by the plan.
    """

    quotas: DataFrame
    budgets: Sequence[float]

    def annotate(self, keyed_docs: DataFrame, budget: float) -> DataFrame:
        """Add ``source_size``, ``target``, ``copies`` and ``taken`` (the total size of all copies).

        Rows whose source is not in the plan get zero copies.
        """
        if budget not in self.budgets:
            raise ValueError(
                f"The plan covers the budgets {list(self.budgets)}, not {budget}"
            )
        # Alias the quota struct to a column that is overwritten anyway, to avoid name collisions.
        quota = F.struct("source_size", "target", "epochs", "threshold").alias("copies")
        quotas = self.quotas.filter(F.col("budget") == budget).select("source", quota)
        extra_copy = (F.col("ticket") < F.col("copies.threshold")).cast("long")
        copies = F.zeroifnull(F.col("copies.epochs") + extra_copy)
        return lookup_join(
            keyed_docs.drop("copies"), quotas, ["source"], spread_by="ticket"
        ).withColumns(
            {
                "source_size": F.col("copies.source_size"),
                "target": F.col("copies.target"),
                "copies": copies,
                "taken": copies * F.col("size"),
            }
        )

    def sample(self, keyed_docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled mix: one annotated row per copy, with a zero-based ``epoch``."""
        sampled_docs = self.annotate(keyed_docs, budget).filter(F.col("copies") > 0)
        return sampled_docs.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )


def plan_mix(
    keyed_docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float],
    max_epochs: int = 2,
) -> MixPlan:
    """Compute sampling quotas from a DataFrame with ``source``, ``size`` and ``ticket`` columns.

    A budget is a multiple of the total corpus size and is allocated by weight. Each target is
    capped at ``max_epochs`` times its source's size; the excess is redistributed to the other
    sources, or left unallocated if all are capped. Documents are never split, so a source misses
    its target by at most half the size of the rows sharing one sampling key; on a tie those rows
    are excluded. Null is treated as a regular source, and empty input gives an empty plan.

    The input is scanned several times.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("A mix needs budgets of 0 or more, and at least one epoch")
    rows = keyed_docs.select("source", "size", "ticket")
    source_sizes = materialize(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources = materialize(weighting(source_sizes), "weights")
    targets = _allocate_targets(sources, sorted(set(budgets)), max_epochs)

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - epochs * F.col("source_size")
    thresholds = _find_sampling_thresholds(
        rows, targets.select("source", "budget", remainder.alias("wanted"))
    )
    quotas = lookup_join(
        targets, thresholds, ["source", "budget"], spread_by="source"
    ).withColumns({"epochs": epochs, "threshold": F.zeroifnull("threshold")})
    return MixPlan(materialize(quotas, "quotas"), budgets)


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate a target size per source and budget by water-filling. Budgets must be ascending.

    The level (target size per unit of weight) is raised until no further source reaches its cap.
    """
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, allocations = 0.0, []
    for budget in budgets:
        while True:
            is_capped = cap <= weight * level
            capped_size, uncapped_weight = sources.agg(
                F.zeroifnull(F.sum(F.when(is_capped, cap))),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            next_level = (
                (budget * total_size - capped_size) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level:
                break
            level = next_level
        target = F.least(cap, weight * level).alias("target")
        allocations.append(F.struct(F.lit(float(budget)).alias("budget"), target))
    return sources.select("source", "source_size", F.inline(F.array(*allocations)))


def _find_sampling_thresholds(rows: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find, per source and budget, the key threshold whose sampled size is closest to ``wanted``.

    Each pass refines only the bucket in which the cumulative size crosses ``wanted``, splitting it
    on the next bits of the sampling key, until the bucket holds a single key.
    """
    boundaries = remainders.filter(F.col("wanted") > 0).withColumn(
        "bucket", F.lit(0).cast("long")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    for shift in range(_TICKET_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary_rows = lookup_join(
            rows.withColumn("bucket", F.shiftright("ticket", shift + _BUCKET_BITS)),
            boundaries.select("source", "bucket", "budget", "wanted"),
            ["source", "bucket"],
            spread_by="ticket",
            how="inner",
        )
        sub_bucket = F.shiftright("ticket", shift).alias("bucket")
        histogram = boundary_rows.groupBy("source", "budget", "wanted", sub_bucket).agg(
            F.sum("size").alias("size"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        remaining_size = F.col("wanted") - (cumulative_size - F.col("size"))
        crossing_buckets = histogram.withColumn("wanted", remaining_size).filter(
            (F.col("wanted") >= 0) & (F.col("wanted") < F.col("size"))
        )
        boundaries = materialize(crossing_buckets, "boundaries")
        if boundaries.filter(F.col("low") < F.col("high")).isEmpty():
            break
    round_up = (2 * F.col("wanted") > F.col("size")).cast("long")
    return boundaries.select(
        "source", "budget", (F.col("low") + round_up).alias("threshold")
    )
