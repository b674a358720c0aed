import random
from fractions import Fraction

import pandas as pd
import pytest

from drivegauge.llm import mixing, queries
from drivegauge.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    plan_mix,
    with_sampling_keys,
)
from drivegauge.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import to_pandas, get_physical_plan

# Sorted by code point, so the emoji comes after U+FFFD.
SOURCES = ["", "Zeta", "hot", "é", "�", "😀", None]


def compute_expected_targets(source_sizes, weights, budget):
    targets, remaining_budget = {}, budget * sum(source_sizes.values())
    while pending_weights := {
        name: weight for name, weight in weights.items() if name not in targets
    }:
        shares = {
            name: remaining_budget * weight / sum(pending_weights.values())
            for name, weight in pending_weights.items()
        }
        capped_targets = {
            name: 2 * source_sizes[name]
            for name, share in shares.items()
            if share > 2 * source_sizes[name]
        }
        targets |= capped_targets or shares
        remaining_budget -= sum(capped_targets.values())
    return targets


def compute_expected_copies(source_pdf: pd.DataFrame) -> pd.Series:
    epochs, remainder = divmod(source_pdf["target"].iloc[0], source_pdf["size"].sum())
    sizes = source_pdf.sort_values("ticket")["size"]
    return (
        (epochs + (sizes.cumsum() - sizes / 2 < remainder))[sizes > 0]
        .astype(int)
        .sort_index()
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 20_000,
        *("w " * rng.randint(1, 300) for _ in range(3000)),
    ]
    return texts, rng.choices(SOURCES, [1, 10, 30, 3, 10, 10, 10], k=len(texts))


def test_source_mix_meets_per_source_targets(spark, corpus, tmp_path):
    texts, sources = corpus
    documents(spark, texts, sources=sources).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mix_pdf = to_pandas(queries.source_mix(spark, str(tmp_path)), "doc_id")
    assert mix_pdf["size"].tolist() == [len(split_words(text)) for text in texts]
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()

    rows_by_source = {
        name: mix_pdf[[source == name for source in sources]] for name in SOURCES
    }
    source_sizes = {
        name: int(source_pdf["size"].sum())
        for name, source_pdf in rows_by_source.items()
    }
    targets = compute_expected_targets(
        source_sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), Fraction(3, 2)
    )
    assert (
        0
        < sum(targets[name] == 2 * source_sizes[name] for name in SOURCES)
        < len(SOURCES)
    )
    for name, source_pdf in rows_by_source.items():
        assert set(source_pdf["source_size"]) == {source_sizes[name]}
        assert source_pdf["target"].to_numpy() == pytest.approx(
            float(targets[name]), rel=1e-12
        )
        assert (
            abs(source_pdf["taken"].sum() - targets[name])
            <= source_pdf["size"].max() / 2
        )


def test_thresholds_match_sort_based_sampling_and_smaller_mixes_are_subsets(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 6)
    keyed_df = materialize(
        with_sampling_keys(documents(spark, corpus[0], sources=corpus[1]))
    )
    budgets = [0.1, 0.4, 1.2]
    plan = plan_mix(keyed_df, fixed_weights({"hot": 3, None: 0}, default=1), budgets)
    mixes = [to_pandas(plan.annotate(keyed_df, budget), "doc_id") for budget in budgets]
    for mix_pdf in mixes:
        assert not mix_pdf["copies"][mix_pdf["source"].isna()].any()
        for _, source_pdf in mix_pdf.groupby("source"):
            assert (
                source_pdf["copies"][source_pdf["size"] > 0].tolist()
                == compute_expected_copies(source_pdf).tolist()
            )
    assert (
        (mixes[0]["copies"] <= mixes[1]["copies"])
        & (mixes[1]["copies"] <= mixes[2]["copies"])
    ).all()

    sample_df = plan.sample(keyed_df, 1.2)
    assert sample_df.count() == mixes[2]["copies"].sum()
    assert "Sort" not in get_physical_plan(
        sample_df
    ) and "hashpartitioning" not in get_physical_plan(sample_df)
    with pytest.raises(ValueError, match="budgets"):
        plan.annotate(keyed_df, 0.2)


def test_duplicate_rows_get_equal_copies_and_ties_round_down(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b"] * 2, [None] * 2), "copies", "size", "bucket"
    )
    keyed_df = with_sampling_keys(docs_df)
    plan = plan_mix(keyed_df, cyclic_weights([1]), [1.5, 1.6, 9])
    for budget, expected_copies in ((1.5, 1), (1.6, 2), (9, 2)):
        annotated_df = plan.annotate(keyed_df, budget).select("copies", "bucket")
        assert annotated_df.collect() == [(expected_copies, "mine")] * 2


def test_empty_input_returns_empty_mix(spark):
    keyed_df = with_sampling_keys(documents(spark, []))
    assert (
        plan_mix(keyed_df, cyclic_weights([1]), [1]).sample(keyed_df, 1).collect() == []
    )
