"""Per-line counts and features for a batch of texts, used by the quality rules."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drivegauge.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    row_sums,
    offsets_to_row_indices,
    mix64,
)
from drivegauge.llm.words import Words, window_hashes, count_remaining_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_SENTENCE_ENDS = ".!?\"')…”»。！？"
# Disjoint byte classes, counted per line.
_BYTE_CLASSES = {
    "symbol": SYMBOLS.encode(),
    "exclamation": b"!",
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "no_character": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}


@dataclass(frozen=True)
class Lines:
    """Statistics for non-blank lines. Text ``i`` spans lines ``bounds[i]:bounds[i + 1]``.

    Attributes:
        bounds: Offset of each text's first line.
        counts: Per-line counts that sum to the totals for each text.
        features: Per-line surface features, ranging from 0 to 1.
    """

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds and compute counts and features for each non-blank line."""
        lines_by_text = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_rtrim_whitespace(lines_by_text.flatten())
        has_word = pc.binary_length(trimmed).to_numpy() > 0
        lines = lines_by_text.flatten().filter(has_word)
        text_offsets = lengths_to_offsets(has_word)[lines_by_text.offsets.to_numpy()]

        words = Words.of(lines)
        n_words = np.diff(words.bounds)
        class_counts = _count_byte_classes(lines)
        n_chars = pc.binary_length(lines).to_numpy() - class_counts["no_character"]
        n_repeat_words = row_sums(
            _in_repeated_window(words.codes, words.bounds[text_offsets]), words.bounds
        )
        is_duplicate = _equals_earlier_line(lines, text_offsets)
        repeats_previous_word = np.diff(words.codes, prepend=-1) == 0
        repeats_previous_word[words.bounds[:-1]] = False
        last_character = pc.utf8_slice_codeunits(trimmed.filter(has_word), -1)
        ends_sentence = pc.is_in(last_character, pa.array(list(_SENTENCE_ENDS)))

        counts = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": class_counts["symbol"],
            "n_dup_lines": is_duplicate,
            "n_repeat_words": n_repeat_words,
        }
        # Smooth the denominators so that very short lines do not get extreme ratios.
        features = {
            "bias": np.ones(len(lines)),
            "brevity": 1 / np.sqrt(n_words),
            "ends_sentence": ends_sentence.to_numpy(zero_copy_only=False),
            "symbols": np.minimum(class_counts["symbol"] / (n_words + 1), 1),
            "exclamations": np.minimum(class_counts["exclamation"] / (n_words + 3), 1),
            "capitals": class_counts["upper"] / (n_chars + 8),
            "digits": class_counts["digit"] / (n_chars + 8),
            "stutter": row_sums(repeats_previous_word, words.bounds) / (n_words + 1),
            "repeated": n_repeat_words / n_words,
            "duplicate": is_duplicate,
        }
        return cls(text_offsets, counts, features)


def _count_byte_classes(lines: pa.Array) -> dict[str, np.ndarray]:
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_idx, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_idx
    data, offsets = to_byte_buffer(lines)
    bin_indices = np.repeat(np.arange(len(lines)) * n_classes, np.diff(offsets))
    bin_indices += byte_to_class[data]
    counts = np.bincount(bin_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T))


def _equals_earlier_line(lines: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
    keys = (
        offsets_to_row_indices(text_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Flag each word covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(count_remaining_words(text_offsets) >= REPEAT_WINDOW)
    text_word_hashes = mix64((offsets_to_row_indices(text_offsets) << 32) | codes)
    ngram_hashes = window_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
