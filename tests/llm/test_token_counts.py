import json
import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from drivegauge.llm.inputs import WORD_TOKENIZER, tokenizer_path
from drivegauge.llm.token_counts import TokenCounter, count_merges, count_tokens
from drivegauge.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def read_tokenizer_definition(name):
    return Path(urlsplit(tokenizer_path(name)).path).read_text()


def count_reference_tokens(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def counter_and_library(request):
    return TokenCounter(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:])).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer_for_arbitrary_text(
    counter_and_library, texts
):
    counter, reference_tokenizer = counter_and_library
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        reference_tokenizer, texts
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges([], {}) == 0
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("abcd", {("b", "c"): 3, ("a", "b"): 1, ("c", "d"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1


def test_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: pa.array(map(len, words), pa.int64()), max_bytes=60)
    for batch in (["a", "bb"], ["bb", "ccc", "dddd", "eeeee"], [], ["eeeee", "a"]):
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            len(word) for word in batch
        ]


def test_count_tokens_handles_edge_case_rows_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(0), 2000),
        "ab" * 30_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    counts_df = count_tokens(docs_df, tokenizer_path(WORD_TOKENIZER)).select(
        "n_bytes", "n_tokens"
    )
    expected = count_reference_tokens(
        Tokenizer.from_str(read_tokenizer_definition(WORD_TOKENIZER)), texts
    )
    assert counts_df.collect() == [
        (len((text or "").encode()), num_tokens)
        for text, num_tokens in zip(texts, expected)
    ]
    assert (
        count_tokens(docs_df.limit(0), tokenizer_path(WORD_TOKENIZER)).collect() == []
    )


def test_rejects_tokenizer_with_byte_fallback(spark, tmp_path):
    tokenizer_config = json.loads(read_tokenizer_definition(WORD_TOKENIZER))
    tokenizer_config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))
