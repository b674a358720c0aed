import random
import re
import zlib

import pyarrow.parquet as pq
import pytest

from drivegauge.llm import queries
from drivegauge.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, to_pandas, get_physical_plan

HOT_KEY_TEXT = "a third of all rows " * 5


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    unique_texts = [
        f"{n} " + "é" * min(int(rng.paretovariate(1) * 10), 500) for n in range(5000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *unique_texts,
        *(text for text in unique_texts[:900] if len(text) < 99),
        *[HOT_KEY_TEXT] * 3000,
    ]


def assert_contiguous_slots(sharded_pdf):
    for _, shard_rows in sharded_pdf.groupby("shard"):
        assert sorted(shard_rows["slot"]) == list(range(len(shard_rows)))


def test_shards_are_balanced_and_only_hot_key_is_split(spark, texts, tmp_path):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.document_shards(spark, str(tmp_path))
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded_df))
    sharded_pdf = to_pandas(sharded_df, "doc_id").assign(
        text=[text or "" for text in texts]
    )
    assert sharded_pdf["size"].tolist() == [
        len(text.encode()) + 16 for text in sharded_pdf["text"]
    ]
    assert sharded_pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in sharded_pdf["text"]
    ]
    assert_contiguous_slots(sharded_pdf)

    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        0.02 * shard_sizes.mean(), sharded_pdf["size"].max()
    )
    shards_per_text = sharded_pdf.groupby("text")["shard"].nunique()
    assert shards_per_text.index[shards_per_text > 1].tolist() == [HOT_KEY_TEXT]


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, texts, tmp_path
):
    docs_df = documents(spark, texts)
    sharded_df = assign_shards(docs_df, 3)
    assert_same_rows(assign_shards(docs_df.repartition(5, "n_chars"), 3), sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_assign_shards_handles_edge_case_inputs(spark):
    docs_df = documents(
        spark, ["same"] * 50 + [None, "x" * 3_000_000], [None] * 50 + [1, 1]
    )
    sharded_pdf = to_pandas(
        assign_shards(with_conflicting_columns(docs_df, "shard", "_key", "_range"), 4)
    )
    assert_contiguous_slots(sharded_pdf)
    assert sharded_pdf["shard"].between(0, 3).all()
    assert sharded_pdf["shard"][sharded_pdf["text"] == "same"].nunique() == 1
    assert set(sharded_pdf["_key"]) == set(sharded_pdf["_range"]) == {"mine"}
    assert assign_shards(docs_df.limit(0), 4).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs_df, 0)
