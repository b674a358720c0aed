import random
import struct
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from drivegauge.llm import sentence_piece
from drivegauge.llm.inputs import PIECE_MODEL, tokenizer_path
from drivegauge.llm.piece_model import PieceType, PieceModel
from drivegauge.llm.sentence_piece import PieceCodec
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def encode_length_delimited_field(field_number, content):
    return bytes([field_number << 3 | 2, len(content)]) + content


def build_serialized_model(piece_scores, is_unigram, byte_fallback):
    """Serialize a small test model with the default dummy prefix and extra-whitespace removal."""
    entries = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    entries += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [(text, score, PieceType.NORMAL) for text, score in piece_scores.items()]
    messages = [
        encode_length_delimited_field(
            1,
            encode_length_delimited_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in entries
    ]
    trainer_spec = bytes([0x18, 1 if is_unigram else 2, 0x98, 0x02, byte_fallback])
    return (
        b"".join(messages)
        + encode_length_delimited_field(2, trainer_spec)
        + encode_length_delimited_field(
            3, encode_length_delimited_field(1, b"identity")
        )
    )


@pytest.fixture(scope="module")
def content():
    return Path(urlsplit(tokenizer_path(PIECE_MODEL)).path).read_bytes()


@pytest.fixture(scope="module")
def codec(content):
    return PieceCodec(content)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from([*EDGE_CASE_TEXTS[1:], "▁"])).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    token_ids, parity = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts, num_threads=1)
    assert parity.all()


def test_encode_matches_sentencepiece_for_space_runs_with_tied_scores(codec, library):
    texts = [
        prefix + " " * num_spaces + suffix
        for num_spaces in range(100)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]
    assert codec.encode(pa.array(texts))[0].to_pylist() == library.encode(
        texts, num_threads=1
    )


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 280) | st.integers(0, 31_999)), min_size=1))
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("is_unigram", [True, False])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_and_bpe_models_match_sentencepiece(is_unigram, byte_fallback):
    rng = random.Random(0)
    vocabulary = [*"▁abcé", "▁a", "ab", "bc", "abc", "▁ab", "cé", "aa", "▁abc"]
    model_proto = build_serialized_model(
        {text: -rng.uniform(1, 9) for text in vocabulary}, is_unigram, byte_fallback
    )
    codec = PieceCodec(model_proto)
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices([*"aabbcé  x😀\n", "<s>"], k=rng.randrange(14)))
        for _ in range(500)
    ]
    token_ids, parity = codec.encode(pa.array(texts))
    matches = [
        actual == expected
        for actual, expected in zip(token_ids.to_pylist(), library.encode(texts))
    ]
    # Unigram segmentations of "aaa" have equal scores, so floating-point rounding breaks the tie.
    assert all(
        is_match or (is_unigram and "aaa" in text)
        for is_match, text in zip(matches, texts)
    )
    assert all(has_parity or "aaa" in text for has_parity, text in zip(parity, texts))
    assert codec.decode(token_ids).to_pylist() == [
        library.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_parity_flag_reports_mismatch_with_sentencepiece():
    # SentencePiece merges the leftmost pair on tied scores, which fixed merge ranks cannot match.
    tied_model_proto = build_serialized_model(
        dict.fromkeys(["▁", "a", "b", "ab", "ba"], -1), False, False
    )
    assert PieceCodec(tied_model_proto).encode(pa.array(["aba", "a bab"]))[
        1
    ].tolist() == [True, False]


def test_edge_case_rows_and_long_texts_round_trip(spark, library):
    model_path = tokenizer_path(PIECE_MODEL)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(0), 2000),
        "ab" * 30_000,
    ]
    docs_df = documents(spark, [*texts, "a▁b"], [None] * (len(texts) + 1))
    encoded_df = sentence_piece.encode(
        with_conflicting_columns(docs_df, "token_ids", "decoded"), model_path
    )
    *rows, space_marker_row = sentence_piece.decode(encoded_df, model_path).collect()
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == library.encode(text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), text or "")
        assert row.parity and row.round_trip
    assert (space_marker_row.decoded, space_marker_row.round_trip) == ("a b", False)
    assert sentence_piece.encode(docs_df.limit(0), model_path).collect() == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, codec, library):
    token_ids_df = create_local_dataframe(
        spark, [(None,), ([None, *library.encode("a b")],)], "token_ids array<int>"
    )
    decoded_df = sentence_piece.decode(token_ids_df, tokenizer_path(PIECE_MODEL))
    assert [row.decoded for row in decoded_df.collect()] == ["", "a b"]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(pa.array([[-1]]))


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_parse_rejects_truncated_model(content, length):
    with pytest.raises(ValueError):
        PieceModel.parse(content[:length])
