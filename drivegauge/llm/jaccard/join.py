"""Similarity self-join of a corpus, with near-duplicate clustering and deduplication."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.llm.arrays import run_offsets
from drivegauge.llm.frames import deduplicate_by_id, sanitize_text, unique_column_name
from drivegauge.llm.jaccard.components import Components
from drivegauge.llm.jaccard.crowded_lists import (
    pairs_across_components,
    pairs_with_representatives,
    with_shared_counts,
)
from drivegauge.llm.jaccard.segments import ShingleSets, Similarity
from drivegauge.llm.jaccard.short_lists import probe_short_lists
from drivegauge.llm.tasks import Columns, annotate_texts
from drivegauge.operators.joins import lookup_join, salted_join
from drivegauge.schema import column
from drivegauge.sources.scratch import materialize, materialize_result, temporary


class JaccardJoin:
    """A Jaccard similarity self-join over a document table, indexed eagerly in three scans.

    Documents with identical shingle sets form an equivalence class identified by its smallest id,
    and only that document enters the join. There are no false negatives, and every match is
    verified on the actual words.

    Null or blank texts have no shingles and no matches. Texts are never truncated, and the
    threshold is inclusive. Rows with the same id are deduplicated to the one with the greatest
    text. Rows with a null id are skipped, and other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self._similarity = similarity
        df = docs.select(
            column(id_col).cast("long").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        texts = deduplicate_by_id(df.dropna(subset="id"), "id", "text")
        self._profiles = _profiles(texts, similarity)

        is_duplicate = F.col("id") != F.col("class_id")
        duplicates = self._profiles.filter(is_duplicate).select("id", "class_id")
        distinct = lookup_join(texts, duplicates, ["id"], spread_by="id").filter(
            F.isnull("class_id")
        )
        set_bands = self._profiles.filter(~is_duplicate).select(
            "id", "size", F.inline("bands")
        )
        self._pairs, unresolved_ids = probe_short_lists(
            distinct.drop("class_id"), set_bands, similarity
        )

        paired_ids = self._pairs.select(
            F.explode(F.array("left", "right")), F.lit(False)
        )
        flagged_ids = unresolved_ids.withColumn("unsettled", F.lit(True)).union(
            paired_ids
        )
        flags = flagged_ids.groupBy("id").agg(F.bool_or("unsettled").alias("unsettled"))
        with temporary(flags, "candidate-ids") as candidate_ids:
            self._texts = materialize(
                lookup_join(texts, candidate_ids, ["id"], "id", "inner"), "candidates"
            )
        self._crowd = self._narrowed(self._texts.filter("unsettled"), Components())

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each document."""
        return self._profiles.selectExpr(
            "id AS doc_id", "size AS n_shingles", "class_id"
        )

    def links(self) -> DataFrame:
        """Return all matching class pairs ``left < right`` with ``intersection`` and ``union``.

        A cluster of ``n`` near duplicates has up to ``n * (n - 1) / 2`` pairs. ``components``
        avoids enumerating them.
        """
        pairs = self._pairs
        if self._crowd is not None:
            pairs = pairs.union(pairs_across_components(self._crowd, self._similarity))
        return self._verified(pairs)

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the smallest id in each connected component.

        Sets in long posting lists are first compared with a few representatives of those lists.
        After that, only candidate pairs that span two components are generated and verified.
        """
        if self._crowd is None:
            components = Components().merge(self._verified(self._pairs))
        else:
            candidates = self._pairs.union(
                pairs_with_representatives(self._crowd, self._similarity)
            )
            components = Components().merge(self._verified(candidates))
            if (remaining := self._narrowed(self._crowd, components)) is not None:
                components = components.merge(
                    self._verified(pairs_across_components(remaining, self._similarity))
                )
        return components.label(self.classes(), "class_id", "component_id")

    def _narrowed(self, sets: DataFrame, components: Components) -> DataFrame | None:
        """Return the sets that could still match another component, or None if there are none."""
        if sets.isEmpty():
            return None
        remaining = with_shared_counts(sets, components, self._similarity)
        return None if remaining.isEmpty() else remaining

    def _verified(self, candidates: DataFrame) -> DataFrame:
        similarity = self._similarity

        @F.arrow_udf("intersection long, union long")
        def compute_overlap(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            get_shingles = lru_cache(maxsize=4)(similarity.shingles)
            for left_texts, right_texts in batches:
                sizes = []
                for left, right in zip(left_texts, right_texts):
                    left_set = get_shingles(left.as_py())
                    right_set = get_shingles(right.as_py())
                    overlap = len(left_set & right_set)
                    sizes.append((overlap, len(left_set) + len(right_set) - overlap))
                yield pa.array(
                    sizes, pa.struct({"intersection": pa.int64(), "union": pa.int64()})
                )

        texts = self._texts.select("id", F.col("text").cast("binary"))
        is_match = 100 * F.col("intersection") >= similarity.percent * F.col("union")
        with temporary(candidates.distinct(), "pairs") as pairs:
            # Only the first join needs salting: once the pairs include a text, Spark detects
            # skewed keys by their size in bytes and splits them automatically.
            scored_pairs = (
                salted_join(
                    pairs, texts.toDF("left", "left_text"), ["left"], spread_by="right"
                )
                .join(texts.toDF("right", "right_text"), "right")
                .select(
                    "left",
                    "right",
                    F.inline(F.array(compute_overlap("left_text", "right_text"))),
                )
            )
            return materialize(scored_pairs.filter(is_match), "links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id are deduplicated to the one with the greatest text. Rows with a null id or
    no words match nothing and are kept.
    """
    distinct = deduplicate_by_id(docs, id_col, text_col)
    join_key = unique_column_name(docs, "id")
    canonical_id_col = unique_column_name(docs, "kept_id")

    def find_duplicates() -> DataFrame:
        components = JaccardJoin(distinct, similarity, id_col, text_col).components()
        return components.filter("doc_id != component_id").select(
            "doc_id", "component_id"
        )

    duplicates = materialize_result(find_duplicates, "duplicates").toDF(
        join_key, canonical_id_col
    )
    joined = lookup_join(
        distinct.withColumn(join_key, column(id_col).cast("long")),
        duplicates,
        [join_key],
        join_key,
    )
    return joined.filter(F.isnull(canonical_id_col)).drop(join_key, canonical_id_col)


def _profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``id``, ``size``, ``class_id`` and ``bands`` (non-empty segment counts) per text."""

    def profile_batch(batch: pa.Array) -> Columns:
        sets = ShingleSets.of(batch, similarity)
        bands = [[] for _ in range(len(batch))]
        for segments in sets.segments():
            non_empty = np.flatnonzero(segments.is_filled())
            offsets = run_offsets(segments.owner[non_empty])
            for first, count in zip(non_empty[offsets[:-1]], np.diff(offsets)):
                bands[segments.owner[first]].append((segments.band[first], count))
        return {
            "size": sets.sizes(),
            "fingerprint": sets.fingerprints(),
            "bands": bands,
        }

    schema = (
        "size long, fingerprint binary, bands array<struct<band: byte, filled: long>>"
    )
    with temporary(
        annotate_texts(texts, "text", profile_batch, schema).drop("text"), "sets"
    ) as sets:
        duplicate_groups = (
            sets.filter(F.col("size") > 0)
            .groupBy("fingerprint")
            .agg(F.min("id").alias("class_id"), F.count("*").alias("documents"))
            .filter(F.col("documents") > 1)
            .drop("documents")
        )
        with temporary(duplicate_groups, "classes") as classes:
            class_id = F.coalesce("class_id", "id").alias("class_id")
            joined = lookup_join(sets, classes, ["fingerprint"], spread_by="id")
            return materialize(
                joined.select("id", "size", class_id, "bands"), "profiles"
            )
