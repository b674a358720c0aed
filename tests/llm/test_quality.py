import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from drivegauge.llm.crf import ChainCrf
from drivegauge.llm.quality import PRIOR_MODEL, fit_line_model, evaluate_quality
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_physical_plan, values

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def junk(rng, kind):
    """Generate low-quality text: menus (kind 0), symbol-heavy lines (1) or repeated words (2)."""
    format_line = [
        " | ".join,
        "### ".join,
        lambda words: " ".join(word for word in words for _ in range(4)),
    ][kind]
    return "\n".join(
        format_line(generate_words(rng, rng.randint(6, 20))) for _ in range(4)
    )


def score_label_sequence(model, features, labels):
    emission_score = sum(
        row @ model.weights for row, label in zip(features, labels) if label
    )
    return emission_score + sum(model.transitions[a, b] for a, b in pairwise(labels))


def test_measures_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é#\n", "a b\n", "a b \n", "\r\n", "\n", "|\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        "same " * 8,
        "same " * 9,
        generate_prose(rng, 20_000),
    ]
    quality_df = evaluate_quality(documents(spark, texts)).orderBy("doc_id")
    assert quality_df.select(MEASURES).collect() == [
        compute_expected_measures(text) for text in texts
    ]


def test_quality_thresholds_are_inclusive(spark):
    unique_words = [
        f"w{'abcdefghij'[n // 10]}{'abcdefghij'[n % 10]}" for n in range(100)
    ]
    word_lists = [
        unique_words[:19],
        unique_words[:20],
        unique_words[:85] + unique_words[:15],
        unique_words[:84] + unique_words[:15],
    ]
    quality_df = evaluate_quality(
        documents(spark, [" ".join(words) for words in word_lists])
    )
    assert values(quality_df, "kept", "doc_id") == [False, True, True, False]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    for length in (1, 2, 5, 8):
        model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
        features = rng.normal(size=(length, 3))
        label_sequences = np.array(list(product((0, 1), repeat=length)))
        scores = np.array(
            [
                score_label_sequence(model, features, labels)
                for labels in label_sequences
            ]
        )
        decoded = model.decode(features, np.array([0, 0, length]))
        assert decoded.tolist() == label_sequences[scores.argmax()].tolist()
        probabilities = np.exp(scores) / np.exp(scores).sum()
        assert model.marginals(features[None])[0][0, :, 1] == pytest.approx(
            probabilities @ label_sequences
        )


def test_short_line_inherits_label_of_adjacent_lines(spark):
    rng = random.Random(2)
    texts = [f"{generate_prose(rng)}\nSee also\n{generate_prose(rng)}"]
    texts.append(f"{junk(rng, 0)}\nSee also\n{junk(rng, 0)}\n{generate_prose(rng, 1)}")
    labels = values(
        evaluate_quality(documents(spark, texts)), "line_is_content", "doc_id"
    )
    assert labels == [[True] * 9, [False] * 9 + [True]]


def test_fitted_model_is_accurate_on_held_out_documents(spark):
    rng = random.Random(3)
    # Lowercase, unpunctuated text is also labelled low quality here; the prior model misses it.
    low_quality_generators = [
        lambda: junk(rng, rng.randrange(3)),
        lambda: " ".join(generate_words(rng, 90)),
    ]
    labels = [rng.random() < 0.7 for _ in range(500)]
    docs_df = documents(
        spark,
        [
            (
                generate_prose(rng)
                if is_high_quality
                else rng.choice(low_quality_generators)()
            )
            for is_high_quality in labels
        ],
    )
    label_rows = [
        *((doc_id, int(labels[doc_id])) for doc_id in range(300)),
        (None, 1),
        (301, None),
    ]
    fitted_model = fit_line_model(
        docs_df,
        create_local_dataframe(spark, label_rows, "doc_id long, quality int"),
        250,
    )

    def compute_accuracy(model):
        predictions = values(
            evaluate_quality(docs_df.filter("doc_id >= 300"), model), "kept", "doc_id"
        )
        return np.mean(np.equal(predictions, labels[300:]))

    assert compute_accuracy(PRIOR_MODEL) < 0.95 < 0.98 < compute_accuracy(fitted_model)


def test_quality_evaluation_handles_edge_case_inputs(spark):
    text = generate_prose(random.Random(4))
    docs_df = with_conflicting_columns(
        documents(spark, [text, text, None], [None, None, 1]), "KEPT", "id"
    )
    quality_df = evaluate_quality(docs_df)
    assert quality_df.select("kept", "id").collect() == [
        (True, "mine"),
        (True, "mine"),
        (False, "mine"),
    ]
    assert "Exchange" not in get_physical_plan(quality_df)
    assert evaluate_quality(docs_df.limit(0)).collect() == []
    assert (
        fit_line_model(
            docs_df, create_local_dataframe(spark, [], "doc_id long, quality int")
        )
        is PRIOR_MODEL
    )
