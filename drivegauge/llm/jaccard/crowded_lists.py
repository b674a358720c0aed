"""Cost-based probe allocation for sets that consist mostly of high-frequency shingles.

These sets are indexed by all their segments, including empty ones, and by each segment's
one-shingle deletions. A probe unit's cost is the number of sets it would return from other
components, and each set picks its cheapest units. A set with some unique text therefore avoids
long posting lists entirely. Joins are either salted or eligible for Spark's skew-join handling,
and aggregations use partial aggregation before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.llm.arrays import run_offsets
from drivegauge.llm.jaccard.components import Components
from drivegauge.llm.jaccard.segments import (
    ShingleSets,
    Similarity,
    max_size_in_band,
    min_difference,
)
from drivegauge.llm.tasks import Columns, annotate_texts, map_texts
from drivegauge.operators.joins import lookup_join, salted_join
from drivegauge.sources.scratch import materialize, temporary

# A posting list holds the segments that match a signature either in full or, if ``shortened``,
# after deleting one shingle.
_POSTING_LIST_KEY = ["signature", "shortened"]
_SET_COLUMNS = ["id", "size", "shared", "component"]
_POSTING_SCHEMA = (
    "id long, size long, shared long, component long, band long, at_home boolean, segment long, "
    "signature long, shortened boolean"
)
# Segments per band used to find a set's representatives. It rarely differs from them in all.
_REPRESENTATIVE_SEGMENTS = 24


def with_shared_counts(
    texts: DataFrame, components: Components, similarity: Similarity
) -> DataFrame:
    """Filter distinct sets (``id``, ``text``) to those that could match another component.

    Adds ``size``, ``parities``, ``component`` and ``shared``. ``shared`` counts the set's shingles
    that also occur in other components, an upper bound on its overlap with any of their sets.
    """

    def hash_shingles(batch: pa.Array) -> Columns:
        sets = ShingleSets.of(batch, similarity)
        return {
            "size": sets.sizes(),
            "shingles": sets.as_lists(),
            "parities": sets.parities(),
        }

    def can_meet_threshold(min_set_size: Column, index: Column) -> Column:
        # A set containing n of the shingles is at least as large as the n-th smallest of their
        # minimum set sizes.
        overlap = index.cast("long") + 1
        return similarity.suffices(
            overlap, F.col("size"), F.greatest(min_set_size, overlap)
        )

    labelled = components.label(texts.select("id", "text"), "id", "component")
    schema = "size long, shingles array<long>, parities array<long>"
    with temporary(
        annotate_texts(labelled, "text", hash_shingles, schema), "shingle-sets"
    ) as sets:
        postings = sets.select(
            "id", "size", "component", F.explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("far"),
            F.min("size").alias("smallest"),
        )
        counts = (
            postings.join(shingle_stats.filter("far"), "shingle")
            .groupBy("id", "size", "component")
            .agg(F.sort_array(F.collect_list("smallest")).alias("smallest"))
            .filter(F.size(F.filter("smallest", can_meet_threshold)) > 0)
            .select(
                "id",
                "size",
                "component",
                F.size("smallest").cast("long").alias("shared"),
            )
        )
        return materialize(
            counts.join(sets.select("id", "text", "parities"), "id"), "crowd"
        )


def pairs_with_representatives(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set with up to four of the most typical and smallest sets in its posting lists.

    In a large cluster of near duplicates, or of short texts that share a passage, this connects
    nearly all members with only a few comparisons each.
    """

    def sign_leading_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        for segments in ShingleSets.of(batch["text"], similarity).segments():
            non_empty = np.flatnonzero(segments.is_filled())
            offsets = run_offsets(segments.owner[non_empty])
            positions = np.arange(len(non_empty)) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            selected = non_empty[positions < _REPRESENTATIVE_SEGMENTS]
            yield {
                **{
                    name: batch[name].take(segments.owner[selected])
                    for name in _SET_COLUMNS[:3]
                },
                "signature": segments.signatures()[selected].view(np.int64),
            }

    def first_id_by(*sort_keys: Column | str) -> Column:
        return F.min(F.struct(*sort_keys, "id"))["id"]

    def null_if_self(name: str) -> Column:
        return F.nullif(name, "id")

    postings = map_texts(
        sets, sign_leading_segments, "id long, size long, shared long, signature long"
    )
    representatives = postings.groupBy("signature").agg(
        first_id_by(
            F.col("size") - F.col("shared"), F.xxhash64("signature", "id")
        ).alias("typical"),
        first_id_by("size").alias("smallest"),
    )
    typical = null_if_self("typical")
    smallest = null_if_self("smallest")
    other_ids = F.array(
        F.mode(typical, True), F.min(typical), F.max(typical), F.mode(smallest, True)
    )
    pairs = (
        postings.join(representatives, "signature")
        .groupBy("id")
        .agg(F.explode(other_ids).alias("other"))
    )
    return _canonicalize_pairs(pairs.dropna())


def pairs_across_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate candidate pairs that cover every match between sets of different components.

    Each probing or indexed set is first joined only to the larger components on the opposite side
    of its posting lists. It is then paired with their sets in those lists, or with all their sets
    if that yields fewer pairs. No pairs are generated within a component.
    """
    signatures = map_texts(
        sets, lambda batch: _build_postings(batch, similarity), _POSTING_SCHEMA
    )
    entries = materialize(signatures, "neighbourhoods")
    probes = materialize(_allocate_probes(entries, similarity), "probes").withColumn(
        "reads", F.lit(True)
    )
    postings = entries.filter("at_home").select(
        *_SET_COLUMNS, *_POSTING_LIST_KEY, F.lit(False)
    )
    component_sizes = materialize(
        sets.groupBy("component").agg(F.count("*").alias("sets")), "weights"
    )
    endpoints = lookup_join(
        probes.union(postings), component_sizes, ["component"], spread_by="id"
    )

    def add_other_prefix(df: DataFrame) -> DataFrame:
        renames = {
            name: f"other_{name}" for name in (*_SET_COLUMNS, "sets", "parities")
        }
        return df.withColumnsRenamed(renames | {"id": "other"})

    join_keys = [*_POSTING_LIST_KEY, "reads"]
    other_component_cols = ["other_sets", "other_component"]
    other_endpoints = add_other_prefix(endpoints).withColumn("reads", ~F.col("reads"))
    component_bounds = other_endpoints.groupBy(*join_keys, *other_component_cols).agg(
        F.count("*").alias("listed"),
        F.min("other_size").alias("other_size"),
        F.max("other_shared").alias("other_shared"),
    )
    max_overlap = F.least("shared", "other_shared")
    can_match = similarity.suffices(max_overlap, F.col("size"), F.col("other_size"))
    candidates = materialize(
        endpoints.join(component_bounds, join_keys)
        .filter(
            (F.array("sets", "component") < F.array(*other_component_cols)) & can_match
        )
        .groupBy(*_SET_COLUMNS, *other_component_cols)
        .agg(
            F.sum("listed").alias("listed"),
            F.collect_list(F.struct(*join_keys)).alias("lists"),
        ),
        "meetings",
    )
    use_full_scan = F.col("listed") >= F.col("other_sets")
    sizes = F.col("size"), F.col("other_size")
    difference = min_difference(F.col("parities"), F.col("other_parities"))
    full_scan_sets = candidates.filter(use_full_scan).join(
        sets.select("id", "parities"), "id"
    )
    full_scan_pairs = salted_join(
        add_other_prefix(sets), full_scan_sets, ["other_component"], "other", "inner"
    ).filter(can_match & (difference <= similarity.max_difference(*sizes)))
    index_pairs = (
        candidates.filter(~use_full_scan)
        .select(*_SET_COLUMNS, "other_component", F.inline("lists"))
        .join(other_endpoints, [*join_keys, "other_component"])
        .filter(can_match)
    )
    return _canonicalize_pairs(full_scan_pairs).union(_canonicalize_pairs(index_pairs))


def _build_postings(batch: pa.RecordBatch, similarity: Similarity) -> Iterator[Columns]:
    """Yield postings for every segment and its one-shingle deletions, for each set and band."""
    for segments in ShingleSets.of(batch["text"], similarity).segments():
        full_indices = np.arange(len(segments.owner))
        indices = np.concatenate([full_indices, segments.segment_of])
        signatures = np.concatenate(
            [segments.signatures(), segments.shortened_signatures()]
        )
        yield {
            **{
                name: batch[name].take(segments.owner[indices]) for name in _SET_COLUMNS
            },
            "band": segments.band[indices],
            "at_home": np.full(len(indices), segments.at_home),
            "segment": segments.number[indices],
            "signature": signatures.view(np.int64),
            "shortened": np.arange(len(indices)) >= len(full_indices),
        }


def _allocate_probes(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Allocate each set's probe units by cost and return the posting lists to probe.

    Only lists with sets from other components are returned. A segment's first unit probes for equal
    segments. Its second probes for segments with one extra shingle or one shingle missing.
    """
    shortened = F.col("shortened")
    match_types = {
        "equal": F.col("at_home") & ~shortened,
        "longer": F.col("at_home") & shortened,
    }
    own_counts = entries.groupBy("signature", "component").agg(
        *(
            F.count_if(condition).alias(f"own_{name}")
            for name, condition in match_types.items()
        )
    )
    totals = own_counts.groupBy("signature").agg(
        *(F.sum(f"own_{name}").alias(name) for name in match_types)
    )
    other_counts = {name: F.col(name) - F.col(f"own_{name}") for name in match_types}
    costs = own_counts.join(totals, "signature").withColumns(other_counts)
    probes = F.array(
        _probe_struct(F.when(shortened, 2).otherwise(1), False, F.col("equal")),
        _probe_struct(F.lit(2), True, F.when(shortened, 0).otherwise(F.col("longer"))),
    )
    set_band_cols = [*_SET_COLUMNS, "band"]
    units = (
        entries.join(costs, ["signature", "component"])
        .filter(~shortened | (F.col("equal") > 0))
        .repartition("id", "band")
        .select(*set_band_cols, "segment", "signature", F.inline(probes))
        .groupBy(*set_band_cols, "segment", "unit")
        .agg(
            F.sum("cost").alias("cost"),
            F.collect_list(
                F.when(F.col("cost") > 0, F.struct(*_POSTING_LIST_KEY))
            ).alias("lists"),
        )
    )
    # The second unit requires the first, so rank it by the greater of their costs.
    effective_cost = F.max("cost").over(
        Window.partitionBy("id", "band", "segment").orderBy("unit")
    )
    cost_window = Window.partitionBy("id", "band").orderBy("price", "unit", "segment")
    size = F.col("size")
    max_difference = similarity.max_difference(
        size, F.least(size, max_size_in_band(F.col("band")))
    )
    return (
        units.withColumn("price", effective_cost)
        .withColumn("cheaper", F.row_number().over(cost_window) - 1)
        .filter(F.col("cheaper") <= max_difference)
        .select(*_SET_COLUMNS, F.inline("lists"))
    )


def _probe_struct(unit: Column, shortened: bool, cost: Column) -> Column:
    return F.struct(
        unit.alias("unit"), F.lit(shortened).alias("shortened"), cost.alias("cost")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("id", "other").alias("left"), F.greatest("id", "other").alias("right")
    )
