import pytest
from pyspark.sql import functions as F

from drivegauge.operators import joins
from drivegauge.session import session_settings
from tests.support import get_physical_plan

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: one third of the rows have key 0 and one third have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    return spark.range(900_000).withColumn("key", join_key)


@pytest.fixture
def names(spark):
    join_key = F.nullif("id", F.lit(1))
    return spark.range(500).select(
        join_key.alias("key"), (F.col("id") + 1).alias("name")
    )


def compute_checksum(df):
    return df.agg(F.count("*"), F.sum(F.hash("id", "key", "name"))).first()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(rows, names, how):
    expected_df = rows.join(names, rows.key.eqNullSafe(names.key), how).drop(names.key)
    assert compute_checksum(
        joins.salted_join(rows, names, ["key"], "id", how)
    ) == compute_checksum(expected_df)


def test_salted_join_distributes_skewed_keys_across_partitions(spark, rows, names):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.salted_join(rows, names, ["key"], "id")
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("name"))
            .collect()
        )
    assert max(row[1] for row in partition_sizes) < 900_000 / 4


def test_lookup_join_broadcasts_only_small_tables(spark, rows, names, monkeypatch):
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(rows, names, ["key"], "id")
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
        large_lookup_df = names.withColumn(
            "name", F.repeat(F.col("name").cast("string"), 1000)
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(rows, large_lookup_df, ["key"], "id")
        )
