import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from drivegauge.llm import queries
from drivegauge.llm.jaccard import (
    JaccardJoin,
    Similarity,
    drop_near_duplicates,
    short_lists,
)
from drivegauge.llm.jaccard.components import Components
from drivegauge.operators import joins
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, run_sql

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_set(text, shingle_size):
    words = split_words((text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_percent):
    """Return pairs that meet the Jaccard threshold, using the first occurrence of each set."""
    canonical_ids = sorted(
        {shingle_sets.index(shingles) for shingles in shingle_sets if shingles}
    )
    candidate_pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(canonical_ids, 2)
    )
    return [
        pair for pair in candidate_pairs if 100 * pair[2] >= threshold_percent * pair[3]
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        edited_words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return edited_words


@pytest.fixture(scope="module")
def texts():
    """Generate many near-threshold pairs, in small and large clusters and across size bands."""
    rng = random.Random(0)
    word_lists = []
    for length, num_copies in [
        (12, 4),
        (20, 5),
        (36, 6),
        (68, 6),
        (70, 60),
        (132, 5),
        (135, 40),
        (900, 4),
    ]:
        base_words = generate_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base_words, rng.randint(0, 1 + length // 30))
            for _ in range(num_copies)
        ]
    passages = [generate_words(rng, length) for length in (60, 25, 12, 8)]
    word_lists += [
        passages[0] + generate_words(rng, rng.randrange(40)) for _ in range(50)
    ]
    word_lists += [
        sum(rng.sample(passages, rng.randint(1, 4)), generate_words(rng, n % 3))
        for n in range(50)
    ]
    chain = generate_words(rng, 200)
    word_lists += [chain[start : start + 44] for start in range(0, 150, 5)]
    word_lists += [chain[::-1][:length] for length in range(1, 40)]
    word_lists += [rng.choices("ab", k=rng.randint(1, 60)) for _ in range(40)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "É",
        "é",
        *map(" ".join, rng.sample(word_lists, len(word_lists))),
    ]


def test_links_and_components_match_brute_force(spark, texts):
    shingle_sets = [build_shingle_set(text, 5) for text in texts]
    expected = find_similar_pairs(shingle_sets, 75)
    join = JaccardJoin(documents(spark, texts))
    assert any(
        100 * intersection == 75 * union for _, _, intersection, union in expected
    )
    assert sorted(join.links().collect()) == expected

    labels = label_connected_components(range(len(texts)), expected)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), canonical_id, labels[canonical_id])
        for doc_id, canonical_id in enumerate(canonical_ids)
    ]


def test_custom_similarity_with_broadcast_joins_disabled(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 50)
    links_df = JaccardJoin(
        documents(spark, texts), Similarity(shingle_words=2, percent=40)
    ).links()
    assert sorted(links_df.collect()) == find_similar_pairs(
        [build_shingle_set(text, 2) for text in texts], 40
    )


def test_chunked_bucket_matching_equals_single_pass(monkeypatch):
    rng = random.Random(1)
    passage = generate_words(rng, 40)
    doc_texts = [
        " ".join(passage[: rng.randrange(40)] + generate_words(rng, 5))
        for _ in range(60)
    ]
    rows = pa.record_batch({"id": np.arange(60), "text": doc_texts})
    batches = [
        pa.record_batch(columns)
        for chunk in (rows[:30], rows[30:35], rows[35:40], rows[40:])
        for columns in short_lists._pack_postings(chunk, Similarity(), buckets=1)
    ]

    def count_matches():
        matches_pdf = pa.Table.from_batches(
            short_lists._match_bucket(iter(batches))
        ).to_pandas()
        return matches_pdf.groupby(["left", "right", "band"])["matches"].sum().to_dict()

    single_pass_counts = count_matches()
    monkeypatch.setattr(short_lists, "_BUCKET_POSTINGS", 1)
    assert count_matches() == single_pass_counts


def test_chain_and_star_components_merge_incrementally(spark):
    chain = [(n, n + 1) for n in range(-5, 12)]
    star = [(150, n) for n in range(100, 200)]
    components = Components()
    for edges in (chain[::2] + star, chain[1::2] + [(12, 199), (500, 501), (501, 500)]):
        components = components.merge(
            create_local_dataframe(spark, edges, "left long, right long").coalesce(1)
        )
    expected = dict.fromkeys([*range(-5, 13), *range(100, 200)], -5) | {
        500: 500,
        501: 500,
    }
    assert dict(components.labels.collect()) == expected


def test_deduplication_handles_edge_case_inputs(spark):
    long_doc_words = generate_words(random.Random(2), 100_000)
    rows = [
        (9, " ".join(long_doc_words)),
        (3, " ".join(long_doc_words[9:])),
        (4, "b"),
        (4, "b"),
        (4, "a"),
        (5, "B"),
    ]
    rows += [(None, "b"), (6, None), (7, " ")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = with_conflicting_columns(docs_df, "id", "_id", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = deduplicated_df.orderBy("doc_id").select("doc_id", "text", "_id").collect()
    assert actual == [(*rows[i], "mine") for i in (6, 1, 2, 7, 8)]
    with pytest.raises(ValueError, match=re.escape("(0, 100]")):
        Similarity(percent=0)


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
