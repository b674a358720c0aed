"""Shingle sets, their size bands, and their segments within a band.

Band ``b`` is the home band of sets with sizes in ``[2**b, 2**(b + 1))``. Two sets are compared in
the smaller one's home band, so each set also probes the lower bands that could contain a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from drivegauge.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    mix64,
)
from drivegauge.llm.words import Words, window_hashes, count_remaining_words


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two shingle sets is at least ``percent`` percent.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing.
    A shorter text has its whole word sequence as a single shingle, and a blank text has none.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("A shingle needs a word, and percent must lie in (0, 100]")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingles as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_difference(self, size: Column, other_size: Column) -> Column:
        """Return the maximum symmetric difference between matching sets of these sizes."""
        return F.floor(
            (size + other_size) * (100 - self.percent) / (100 + self.percent)
        )

    def max_partner_size(self, size: Column) -> Column:
        """Return the size of the largest set that can match a set of this size."""
        return F.floor(size * 100 / self.percent)

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        """Return 1.5 times the segments a set in the band can need, to allow skipping costly ones."""
        return (3 * (100 - self.percent) << band) // self.percent + 1


def max_size_in_band(band: Column) -> Column:
    """Return the largest set size whose home band is ``band``."""
    return F.pow(2, band + 1).cast("long") - 1


def min_difference(parities: Column, other_parities: Column) -> Column:
    """Compute a lower bound on two sets' symmetric difference from ``ShingleSets.parities``."""
    length = F.least(F.size(parities), F.size(other_parities))

    def xor_fold(bitmap: Column) -> Column:
        halves = F.slice(bitmap, 1, length), F.slice(bitmap, length + 1, length)
        folded = F.zip_with(*halves, lambda left, right: left.bitwiseXOR(right))
        return F.when(F.size(bitmap) == length, bitmap).when(
            F.size(bitmap) == 2 * length, folded
        )

    bitmaps = xor_fold(parities), xor_fold(other_parities)
    bit_counts = F.zip_with(
        *bitmaps, lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    return F.zeroifnull(
        F.aggregate(bit_counts, F.lit(0), lambda total, count: total + count)
    )


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of sets, with one band per set.

    Attributes:
        at_home: Whether the sets are in their home band.
        owner: The batch row index of each segment's text.
        band: The band of each segment.
        number: The index of each segment within its set.
        shingles: The hashed shingles of all the sets.
        segment_of: The segment index of each shingle.
    """

    at_home: bool
    owner: np.ndarray
    band: np.ndarray
    number: np.ndarray
    shingles: np.ndarray
    segment_of: np.ndarray

    def is_filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty segments."""
        return np.bincount(self.segment_of, minlength=len(self.owner)) > 0

    def signatures(self) -> np.ndarray:
        """Hash each segment's band, number and shingles."""
        return mix64(self._sums())

    def shortened_signatures(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle deleted."""
        return mix64(self._sums()[self.segment_of] - self.shingles)

    def _sums(self) -> np.ndarray:
        sums = mix64((self.band << 48) | self.number)
        np.add.at(sums, self.segment_of, self.shingles)
        return sums


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit shingle hashes, stored for text ``i`` in ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray
    similarity: Similarity

    @classmethod
    def of(cls, texts: pa.Array, similarity: Similarity) -> "ShingleSets":
        """Hash the distinct shingles of each text."""
        words = Words.of(pc.ascii_lower(texts))
        width = similarity.shingle_words
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.codes]
        windows = window_hashes(word_hashes, width)
        is_shingle = count_remaining_words(words.bounds) >= width
        for start, end in pairwise(words.bounds.tolist()):
            if 0 < end - start < width:
                windows[start] = xxhash.xxh3_64_intdigest(word_hashes[start:end])
                is_shingle[start] = True

        shingles = mix64(windows[is_shingle])
        offsets = lengths_to_offsets(is_shingle)[words.bounds]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(
            shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets], similarity
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.diff(self.bounds)

    def as_lists(self) -> pa.Array:
        """Return the sets as lists of signed integers."""
        return to_list_array(self.shingles.view(np.int64), self.bounds)

    def parities(self) -> pa.Array:
        """Build a parity bitmap for each set, sized at 8 to 16 bits per shingle.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the symmetric difference of their sets.
        """
        lengths = np.maximum((1 << np.frexp(self.sizes())[1].astype(np.int64)) // 8, 1)
        offsets = lengths_to_offsets(lengths)
        row_idx = offsets_to_row_indices(self.bounds)
        bitmaps = np.zeros(offsets[-1], np.uint64)
        word_idx = offsets[row_idx] + (
            (self.shingles >> 6).astype(np.int64) & (lengths[row_idx] - 1)
        )
        np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (self.shingles & 63))
        return to_list_array(bitmaps.view(np.int64), offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        spans = pairwise(self.bounds.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end]) for start, end in spans
        ]

    def segments(self) -> Iterator[Segments]:
        """Yield the sets' segments in their home band, then in each lower band that they probe."""
        sizes = self.sizes()
        min_match_sizes = (sizes * self.similarity.percent + 99) // 100
        home_band, min_band = (
            np.frexp(size)[1].astype(np.int64) - 1 for size in (sizes, min_match_sizes)
        )
        for step in range(int((home_band - min_band).max(initial=0)) + 1):
            band = home_band - step
            is_active = (band >= min_band) & (sizes > 0)
            counts = self.similarity.segment_count(band * is_active) * is_active
            offsets = lengths_to_offsets(counts)
            row_idx = offsets_to_row_indices(offsets)
            shingles = self.shingles[np.repeat(is_active, sizes)]
            first_segment, segment_count = (
                np.repeat(values, sizes * is_active)
                for values in (offsets[:-1], counts)
            )
            segment_of = first_segment + (
                ((shingles >> 36).astype(np.int64) * segment_count) >> 28
            )
            segment_number = np.arange(len(row_idx)) - offsets[row_idx]
            yield Segments(
                step == 0, row_idx, band[row_idx], segment_number, shingles, segment_of
            )
