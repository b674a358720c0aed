"""Build and publish the star schema."""

from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.functions.utc import to_date
from drivegauge.operators import star
from drivegauge.operators.blocks import block_count
from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import Detectors
from drivegauge.operators.joins import lookup_join
from drivegauge.plans.enrichment import enrich
from drivegauge.schema import DEVICE_ATTRIBUTES, POSITION, READING_KEY, ROW_ID
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.tables import (
    publish,
    save_and_reload,
    create_local_dataframe,
    write_table,
)

FACT_TABLE = "fact_device_metrics"
FACT_SORT_COLUMNS = (*READING_KEY, ROW_ID)

# Spark pads part-file numbers to five digits, so sorting by name is only correct up to this many files.
_MAX_SORTED_FILES = 100_000


def star_schema(enriched_df: DataFrame) -> dict[str, DataFrame]:
    """Return the fact table, both dimensions and the three marts, keyed by published table name."""
    return {
        FACT_TABLE: star.fact_device_metrics(enriched_df),
        "dim_device": star.dim_device(enriched_df),
        "dim_time": star.dim_time(enriched_df),
        **star.build_marts(enriched_df),
    }


def run_star_schema(
    spark: SparkSession,
    source: str,
    output: str,
    contamination: float = 0.1,
    z_threshold: float = 3.0,
) -> dict[str, DataFrame]:
    """Enrich a feed once, publish all six tables as Parquet and return the reloaded tables.

    The fact table is partitioned by ``event_date`` and its files are sorted by device and time, so
    a single-device lookup skips most row groups. Each run overwrites the previous output.
    """
    enriched_df = enrich(
        coerce(read_feed(spark, source)),
        [*star.FACT_COLUMNS, *DEVICE_ATTRIBUTES, "is_anomaly"],
        Detectors.of(contamination=contamination, z_threshold=z_threshold),
    )
    tables = star_schema(enriched_df)
    # Rows are time-ordered after the rolling window, so each task writes few date partitions without a shuffle.
    fact_df = tables.pop(FACT_TABLE).withColumn("event_date", to_date("event_ts"))
    fact_df = fact_df.sortWithinPartitions("event_date", *FACT_SORT_COLUMNS)
    run_concurrently(
        spark,
        partial(
            write_table,
            fact_df,
            files.join(output, FACT_TABLE),
            partition_by=["event_date"],
        ),
        partial(publish, tables, output),
    )
    return {
        name: spark.read.schema(table.schema).parquet(files.join(output, name))
        for name, table in {FACT_TABLE: fact_df, **tables}.items()
    }


def run_sorted_fact_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the fact table globally sorted by device and time, in file name order.

    Files are roughly equal in size, so a high-volume device spans several. Overwrites any previous
    output and returns the reloaded table.
    """
    fact_df = star.fact_device_metrics(
        enrich(coerce(read_feed(spark, source)), star.FACT_COLUMNS)
    )
    file_count = min(block_count(spark, fact_df.count()), _MAX_SORTED_FILES)
    partitioned_df = fact_df.repartitionByRange(file_count, *FACT_SORT_COLUMNS)
    return save_and_reload(
        partitioned_df.sortWithinPartitions(*FACT_SORT_COLUMNS), output
    )


def with_saved_position(df: DataFrame) -> DataFrame:
    """Add ``position``, a Parquet table's global row index, ordered by file name and in-file index."""
    indexed_df = df.select("*", "_metadata.file_name", "_metadata.row_index")
    # Safe to collect: one row per file, and the driver already holds the file list to plan the scan.
    file_row_counts = sorted(indexed_df.groupBy("file_name").count().collect())
    start_offsets = accumulate(
        (row_count for _, row_count in file_row_counts), initial=0
    )
    offset_rows = [
        (name, offset) for (name, _), offset in zip(file_row_counts, start_offsets)
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, offset_rows, "file_name string, rows_before long"
    )
    position = (F.col("rows_before") + F.col("row_index")).alias(POSITION)
    return lookup_join(indexed_df, offsets_df, ["file_name"], "row_index").select(
        position, *df.columns
    )


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    counts = [
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
