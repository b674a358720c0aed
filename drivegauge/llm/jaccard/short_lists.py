"""Generate candidate pairs cheaply by exact-match probing of segments with short posting lists.

If a set has more such segments than the maximum number of shingles by which a similar set can
differ, these probes find all its matches. That holds for nearly every document, so the much larger
one-deletion neighbourhoods are built only for the rest.

Postings are packed for the shuffle, at about seven bytes each. Keys that are already hot within a
batch are salted, so a common passage or a group of duplicates does not skew one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    row_sums,
    run_offsets,
    mix64,
)
from drivegauge.llm.jaccard.segments import ShingleSets, Similarity, max_size_in_band
from drivegauge.llm.tasks import Columns, map_texts
from drivegauge.operators.joins import lookup_join, size_in_bytes
from drivegauge.sources.scratch import materialize, temporary

# Maximum length of a short posting list. Keys with more postings are hot (flagged "crowded") and
# are not paired, so each posting generates fewer than this many pairs.
SHORT_LIST = 8

# A 32-bit key identifies a posting list within a bucket. A hash collision can only add a candidate
# or make a key hot.
_POSTING = np.dtype([("key", "u4"), ("id", "i8"), ("band", "i1"), ("crowded", "?")])
_NO_BAND = -1
_BUCKET_POSTINGS = 2_000_000
_MIN_BUCKETS = 64
_MATCH_SCHEMA = "left long, right long, band byte, matches long"


def probe_short_lists(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``left < right``) and the ids of sets that may have more matches.

    Any similar pair missing from the candidates consists of two of those sets. ``texts`` holds the
    ``id`` and ``text`` of distinct sets. ``members`` has one row per set and band, with ``id``,
    ``band``, ``size`` and ``filled`` (the number of non-empty segments).
    """
    num_postings = members.agg(F.sum("filled")).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(num_postings / _BUCKET_POSTINGS), parallelism, _MIN_BUCKETS)
    match_counts = (
        map_texts(
            texts,
            lambda batch: _pack_postings(batch, similarity, buckets),
            "bucket long, packed binary",
        )
        .groupBy("bucket")
        .applyInArrow(_match_bucket, _MATCH_SCHEMA)
        .groupBy("left", "right", "band")
        .agg(F.sum("matches").alias("matches"))
    )
    with temporary(match_counts, "segment-matches") as matches:
        probe_counts = materialize(_with_probe_counts(members, matches), "units")
        pairs = materialize(
            _prune_candidates(matches, probe_counts, similarity), "short-list-pairs"
        )
    size = F.col("size")
    band_max_size = max_size_in_band(F.col("band"))
    max_partner_size = F.when(size > band_max_size, band_max_size).otherwise(
        similarity.max_partner_size(size)
    )
    needs_more_probes = F.col("units") <= similarity.max_difference(
        size, max_partner_size
    )
    return pairs, probe_counts.filter(needs_more_probes).select("id")


def _with_probe_counts(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each member's probe count, ``units``: its non-empty segments, excluding hot keys."""
    hot_key_counts = matches.filter(F.col("left") == F.col("right")).selectExpr(
        "left AS id", "band", "matches"
    )
    probe_count = (F.col("filled") - F.zeroifnull("matches")).alias("units")
    return lookup_join(members, hot_key_counts, ["id", "band"], spread_by="id").select(
        "id", "band", "size", probe_count
    )


def _prune_candidates(
    matches: DataFrame, probe_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop pairs that cannot reach the similarity threshold.

    Each unmatched probe implies a differing shingle, which rules out most pairs.
    """
    pairs = matches.filter(F.col("left") < F.col("right"))
    probe_counts_bytes = probe_counts.agg(size_in_bytes(probe_counts)).first()[0]
    for side in ("left", "right"):
        side_counts = probe_counts.toDF(side, "band", f"{side}_size", f"{side}_units")
        pairs = lookup_join(
            pairs,
            side_counts,
            [side, "band"],
            spread_by="matches",
            table_bytes=probe_counts_bytes,
        )
    sizes = F.col("left_size"), F.col("right_size")
    min_difference = F.greatest("left_units", "right_units") - F.col("matches")
    return pairs.filter(
        (F.least(*sizes) <= max_size_in_band(F.col("band")))
        & similarity.suffices(F.least(*sizes), *sizes)
        & (min_difference <= similarity.max_difference(*sizes))
    ).select("left", "right")


def _pack_postings(
    batch: pa.RecordBatch, similarity: Similarity, buckets: int
) -> Iterator[Columns]:
    """Pack the postings of a batch's non-empty segments into one row per bucket."""
    for segments in ShingleSets.of(batch["text"], similarity).segments():
        is_filled = segments.is_filled()
        keys = segments.signatures()[is_filled]
        ids = batch["id"].to_numpy()[segments.owner[is_filled]]
        postings = np.zeros(len(keys), _POSTING)
        postings["id"], postings["band"] = ids, segments.band[is_filled]

        key_order = np.argsort(keys)
        list_offsets = run_offsets(keys[key_order])
        is_hot_posting = np.repeat(
            np.diff(list_offsets) > SHORT_LIST, np.diff(list_offsets)
        )
        postings["crowded"][key_order[is_hot_posting]] = True
        # Leave one posting per hot key unsalted, to flag the key for postings from other batches.
        is_hot_posting[list_offsets[:-1]] = False
        salted_indices = key_order[is_hot_posting]
        keys[salted_indices] ^= mix64(ids[salted_indices])

        postings["key"] = keys
        bucket_ids = ((keys >> 32) % buckets).astype(np.min_scalar_type(buckets))
        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_offsets = run_offsets(bucket_ids[bucket_order])
        packed = to_binary_array(
            postings.take(bucket_order).view(np.uint8),
            bucket_offsets * _POSTING.itemsize,
        )
        yield {
            "bucket": bucket_ids[bucket_order[bucket_offsets[:-1]]].astype(np.int64),
            "packed": packed,
        }


def _match_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the short posting lists shared by each pair. Self-pairs count a set's hot keys.

    To bound memory, a hot key's postings are replaced by one sentinel as soon as it is detected.
    """
    buffered = np.zeros(0, _POSTING)
    for chunk in _unpack_postings(batches):
        buffered = np.concatenate([buffered, chunk])
        buffered = buffered.take(np.argsort(buffered["key"]))
        list_offsets = run_offsets(buffered["key"])
        is_hot_key = (np.diff(list_offsets) > SHORT_LIST) | (
            row_sums(buffered["crowded"], list_offsets) > 0
        )
        is_hot_posting = np.repeat(is_hot_key, np.diff(list_offsets))
        dropped = buffered[is_hot_posting & (buffered["band"] != _NO_BAND)]
        yield from _count_pair_matches(dropped["id"], dropped["id"], dropped["band"])
        sentinels = list_offsets[:-1][is_hot_key]
        (
            buffered["band"][sentinels],
            buffered["crowded"][sentinels],
            is_hot_posting[sentinels],
        ) = (_NO_BAND, True, False)
        buffered = buffered.compress(~is_hot_posting)

    keys, ids, bands = (
        np.ascontiguousarray(buffered[name]) for name in ("key", "id", "band")
    )
    starts_by_lag = [
        np.flatnonzero(keys[lag:] == keys[:-lag]) for lag in range(1, SHORT_LIST)
    ]
    first_idx = np.concatenate(starts_by_lag)
    second_idx = np.concatenate(
        [starts + lag for lag, starts in enumerate(starts_by_lag, start=1)]
    )
    is_pair = (ids[first_idx] != ids[second_idx]) & (
        bands[first_idx] == bands[second_idx]
    )
    first_idx = first_idx[is_pair]
    second_idx = second_idx[is_pair]
    yield from _count_pair_matches(
        np.minimum(ids[first_idx], ids[second_idx]),
        np.maximum(ids[first_idx], ids[second_idx]),
        bands[first_idx],
    )


def _unpack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a bucket's postings, in one chunk unless the bucket far exceeds its target size."""
    buffer = bytearray()
    for batch in batches:
        buffer += to_byte_buffer(batch["packed"])[0].data
        if len(buffer) > 2 * _BUCKET_POSTINGS * _POSTING.itemsize:
            yield np.frombuffer(buffer, _POSTING)
            buffer = bytearray()
    yield np.frombuffer(buffer, _POSTING)


def _count_pair_matches(
    left: np.ndarray, right: np.ndarray, band: np.ndarray
) -> list[pa.RecordBatch]:
    pairs = pa.table({"left": left, "right": right, "band": band})
    counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return (
        counts.rename_columns([*pairs.column_names, "matches"])
        .combine_chunks()
        .to_batches()
    )
