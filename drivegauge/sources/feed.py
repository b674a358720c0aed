"""Read a job's input feed, with row IDs that reflect arrival order."""

import warnings
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from drivegauge.operators.joins import lookup_join
from drivegauge.schema import IS_COPY, POSITION, ROW_ID, column
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import read_table, create_local_dataframe

_SOURCE_METADATA_COLUMNS = ("_file", "_split", "_at")


class UnreadableRowIdWarning(UserWarning):
    """Some feed rows were assigned new IDs because theirs could not be parsed as integers."""


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table with a unique numeric ``row_id``.

    For a shuffled test set, ``position`` defines the arrival order and becomes the row ID. A table
    with neither column is numbered from 0 by file name and position within the file. Rows with an
    unparseable ID are kept and numbered after all others, and a warning reports their count.
    """
    df = read_table(spark, path)
    if POSITION in df.columns and IS_COPY in df.columns:
        df = df.drop(ROW_ID, IS_COPY).withColumnRenamed(POSITION, ROW_ID)
    if ROW_ID not in df.columns:
        return _assign_row_ids(_materialize_with_source_metadata(df))
    if isinstance(df.schema[ROW_ID].dataType, IntegralType):
        return df.withColumn(ROW_ID, F.col(ROW_ID).cast("long"))

    staged_df = _materialize_with_source_metadata(
        df.withColumn(ROW_ID, F.col(ROW_ID).try_cast("long"))
    )
    max_id, invalid_count = staged_df.agg(
        F.zeroifnull(F.max(ROW_ID)), F.count_if(F.isnull(ROW_ID))
    ).first()
    if not invalid_count:
        return staged_df.drop(*_SOURCE_METADATA_COLUMNS)
    message = f"{path}: {invalid_count} rows without a readable {ROW_ID} are numbered from {max_id + 1}"
    warnings.warn(message, UnreadableRowIdWarning, stacklevel=2)
    renumbered_df = _assign_row_ids(
        staged_df.filter(F.isnull(ROW_ID)).drop(ROW_ID), max_id + 1
    )
    return (
        staged_df.filter(F.isnotnull(ROW_ID))
        .drop(*_SOURCE_METADATA_COLUMNS)
        .unionByName(renumbered_df)
    )


def _materialize_with_source_metadata(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with source file, split offset and ``_at``, a sequence within a split."""
    metadata_exprs = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return materialize(
        df.withColumns(dict(zip(_SOURCE_METADATA_COLUMNS, metadata_exprs))), "arrivals"
    )


def _assign_row_ids(df: DataFrame, first_id: int = 0) -> DataFrame:
    """Add ``row_id``: the row's position in its split, offset by the ID spans of earlier splits."""
    split_keys = ["_file", "_split"]
    # Safe to collect: one row per input split, a list the driver already holds to plan the scan.
    splits = sorted(df.groupBy(*split_keys).agg(F.min("_at"), F.max("_at")).collect())
    start_ids = accumulate(
        (max_seq - min_seq + 1 for *_, min_seq, max_seq in splits), initial=first_id
    )
    offsets = [
        (file, split, start_id - min_seq)
        for (file, split, min_seq, _), start_id in zip(splits, start_ids)
    ]
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_file string, _split long, _shift long"
    )
    row_id = (F.col("_at") + F.col("_shift")).alias(ROW_ID)
    data_columns = map(column, df.drop(*_SOURCE_METADATA_COLUMNS).columns)
    return lookup_join(df, offsets_df, split_keys, "_at").select(row_id, *data_columns)
