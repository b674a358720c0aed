"""Count byte-pair encoding (BPE) tokens without producing token ids.

Each merge joins two symbols into one, so a text's token count is its initial symbol count minus
the number of merges. Counting is a scan with no shuffle, and each executor process merges a word
only once.
"""

import heapq
import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from drivegauge.llm.arrays import row_sums
from drivegauge.llm.tasks import Columns, annotate_texts
from drivegauge.llm.words import WordCache, Words
from drivegauge.sources import files

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_CACHED_PIECES = 1 << 18
_LONGEST_CACHED_PIECE = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, using a BPE file from the tokenizers library.

    Counts match the library's with no added special tokens, truncation or padding. A special token
    that appears literally in a text counts as one. Null and empty texts count as 0, texts of any
    length are counted in full, and each row gets its own result. Raises ``ValueError`` if the
    tokenizer does not use plain BPE merges.
    """
    spark = docs.sparkSession
    definition = files.read_bytes(spark, tokenizer_path).decode()
    _validate_tokenizer_options(json.loads(definition))
    definition_broadcast = spark.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": _get_counter(definition_broadcast.value).count(texts),
        }

    return annotate_texts(docs, text_col, count_batch, "n_bytes long, n_tokens long")


def count_merges(
    initial_symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties).

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries
    are skipped when popped, so ``n`` symbols take ``O(n log n)`` time.
    """
    # The trailing None is a sentinel for both ends. Like a removed symbol, it matches no pair.
    symbols = [*initial_symbols, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(initial_symbols)))
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(pairwise(initial_symbols))
        if pair in ranks
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left] += symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        for first, second in ((prev_index[left], left), (left, successor)):
            new_rank = ranks.get((symbols[first], symbols[second]))
            if new_rank is not None:
                heapq.heappush(heap, (new_rank, first))
    return n_merges


class TokenCounter:
    """Counts tokens by pre-tokenizing texts and applying the tokenizer's merges to each piece."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._vocabulary = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._count_short_piece = lru_cache(_CACHED_PIECES)(self._count_piece)
        self._word_counts = WordCache(self._count_each)
        self._drops_white_space = self._pieces("a \t\n\v\f\rb") == ["a", "b"]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count each text's tokens, summing per-word counts if the tokenizer drops whitespace."""
        if not self._drops_white_space:
            return self._count_each(texts.to_pylist()).to_numpy()
        words = Words.of(texts)
        return row_sums(
            self._word_counts(words.vocabulary).to_numpy()[words.codes], words.bounds
        )

    def _count_each(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._count_text, texts), pa.int64())

    def _count_text(self, text: str) -> int:
        segments = self._specials.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for piece in self._pieces(segment):
                is_short = len(piece) <= _LONGEST_CACHED_PIECE
                n_tokens += (
                    self._count_short_piece(piece)
                    if is_short
                    else self._count_piece(piece)
                )
        return n_tokens

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._pre_tokenize(self._normalize(text))]

    def _count_piece(self, piece: str) -> int:
        raw_symbols = (*piece[:-1], piece[-1] + self._word_end)
        symbols = [symbol for symbol in raw_symbols if symbol in self._vocabulary]
        return len(symbols) - count_merges(symbols, self._ranks)


@lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    tokens = config["added_tokens"]
    if "merges" not in model or not config.get("pre_tokenizer"):
        raise ValueError("Token counts need a BPE tokenizer with a pre-tokenizer")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in tokens)
        and (name != "normalized" or config["normalizer"])
    ]
    if unsupported:
        raise ValueError(
            f"Token counts do not support the tokenizer options {', '.join(unsupported)}"
        )
