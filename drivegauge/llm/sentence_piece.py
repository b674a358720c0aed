"""SentencePiece encoding and decoding, with the tokenizers library as the backend.

Texts are split into chunks at boundaries that no piece can span. Each executor process encodes a
distinct chunk once, in multithreaded batches, and validates it against the SentencePiece library.
The ids of the full texts are then assembled in Arrow. Both directions are scans with no shuffle.
"""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drivegauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    row_sums,
)
from drivegauge.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from drivegauge.llm.tasks import Columns, annotate_texts, ship_package
from drivegauge.llm.words import WordCache
from drivegauge.schema import column
from drivegauge.sources import files

_ENCODED_SCHEMA = (
    "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
)
_CHUNK_RESULT_TYPE = pa.struct({"ids": pa.list_(pa.int32()), "differs": pa.bool_()})

# Appending this normalizer spec to a model file clears the character map and disables the dummy
# prefix and space removal, so that already normalized chunks are encoded unchanged.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# SentencePiece decodes each byte that is not part of a valid UTF-8 sequence as U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode(
    docs: DataFrame, model_path: str, text_col: str = "text", threads: int = 2
) -> DataFrame:
    """Add each text's ``token_ids``, without BOS or EOS tokens, plus a count and validation flags.

    ``n_tokens`` is the token count, ``parity`` is true if the SentencePiece library produces the
    same ids, and ``round_trip`` is true if they decode to the original text. Null and empty texts
    have no tokens, texts are never truncated, and each row gets its own result. ``threads`` is per
    task, and is fixed the first time an executor process encodes.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode_texts(texts: pa.Array) -> Columns:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        codec = _get_codec(model_broadcast.value)
        ids, parity = codec.encode(texts)
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "parity": parity,
            "round_trip": pc.equal(codec.decode(ids), texts),
        }

    return annotate_texts(docs, text_col, encode_texts, _ENCODED_SCHEMA)


def decode(
    df: DataFrame,
    model_path: str,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each array of token ids.

    A null array decodes to an empty string and null ids are skipped. An id outside the vocabulary
    fails the query.
    """
    model_broadcast = _broadcast_model(df.sparkSession, model_path)
    ship_package(df.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _get_codec(model_broadcast.value).decode(ids)

    non_null_ids = F.coalesce(
        F.array_compact(column(ids_col).cast("array<int>")), F.array()
    )
    return df.withColumn(text_col, decode_udf(non_null_ids))


class PieceCodec:
    """Encodes and decodes Arrow batches with a single SentencePiece model."""

    def __init__(self, content: bytes):
        model = self._model = PieceModel.parse(content)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._yardstick = SentencePieceProcessor(
            model_proto=content + _NO_NORMALIZATION
        )
        self._stretches = WordCache(self._encode_stretches)
        self._can_cut = _splittable_byte_pairs(model)
        self._surfaces = pa.array(map(model.surface, model.pieces), pa.large_binary())
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._is_marked = np.array(
            [piece.text[0] == SPACE_MARKER for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match the SentencePiece library's."""
        data, text_offsets = to_byte_buffer(self._cleaned(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        chunk_offsets = np.searchsorted(boundaries, text_offsets)

        ids, mismatches = (
            self._stretches(chunks.dictionary).take(chunks.indices).flatten()
        )
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[chunk_offsets]
        parity = row_sums(mismatches.to_numpy(zero_copy_only=False), chunk_offsets) == 0
        return to_list_array(ids.flatten(), id_offsets), parity

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(
                f"Token ids must lie between 0 and {len(self._surfaces) - 1}"
            )
        is_visible = ~self._is_control[ids]
        ids = ids[is_visible]
        offsets = lengths_to_offsets(is_visible)[offsets]
        data, surface_offsets = to_byte_buffer(self._surfaces.take(ids))
        starts = surface_offsets[offsets[:-1]]
        ends = surface_offsets[offsets[1:]]
        if self._model.add_dummy_prefix or self._model.remove_extra_spaces:
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            starts[non_empty_rows] += self._is_marked[ids[offsets[non_empty_rows]]]
        return pa.array(
            (_text(data[start:end]) for start, end in zip(starts, ends)), pa.string()
        )

    def _cleaned(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalizer and dummy prefix, and replace space markers with spaces."""
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._model.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _encode_stretches(self, chunks: list[str]) -> pa.Array:
        if not chunks:
            return pa.array([], _CHUNK_RESULT_TYPE)
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        actual = [encoding.ids for encoding in encodings]
        expected = self._yardstick.encode(chunks, num_threads=1)
        return pa.array(
            [(ids, ids != ref_ids) for ids, ref_ids in zip(actual, expected)],
            _CHUNK_RESULT_TYPE,
        )


def _splittable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    if not model.byte_fallback:
        # Consecutive unknown characters form one token, so it is only safe to split before a space.
        can_split[:, np.arange(256) != ord(" ")] = False
    for piece in model.pieces:
        if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
            piece_bytes = np.frombuffer(model.surface(piece), np.uint8)
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    return can_split


def _text(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    content = files.read_bytes(spark, path)
    # Validate on the driver so that an invalid file fails once, not in every task.
    PieceModel.parse(content)
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)
