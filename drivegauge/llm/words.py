"""Dictionary encoding of the words in a batch of texts, and a cache of per-word results."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drivegauge.llm.arrays import lengths_to_offsets

_WINDOW_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        bounds = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], bounds)


def window_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram starting at each word, ignoring text boundaries."""
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= _WINDOW_MULTIPLIER
        hashes[:-offset] += word_hashes[offset:]
    return hashes


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


class WordCache:
    """Caches the per-word results of a batch function, using up to roughly ``max_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 16 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each word. If the cache is full, evict all other words."""
        words = distinct_words.cast(pa.string())
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        request_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[hit_indices]] = hit_indices
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORD_BATCH_SIZE)
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        computed = [self._compute(batch.to_pylist()) for batch in batches]
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = words, results
        return results
