"""Incremental Parquet tables that append numbered directories and never rewrite existing rows.

An increment is visible only after its write commits, so an interrupted job leaves the table
unchanged and a retry writes the same increment again. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drivegauge.sources import files
from drivegauge.sources.tables import write_table

INCREMENT = "increment"
# Part of the ``UpsertTable`` storage format: readers must use the same value as the writer.
SNAPSHOT_EVERY = 16


class AppendTable:
    """An append-only table stored as ``increment=0``, ``increment=1``, etc. under ``path``.

    Each file is sorted by ``sort_by`` to enable data skipping. ``sort_by`` must start with exactly
    the partition columns that vary within a write, or Spark discards the sort order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_by = partition_by
        self.sort_by = sort_by

    def increments(self) -> int:
        """Return the number of committed increments."""
        dir_count = files.count_matching(self.spark, self.path, f"{INCREMENT}=*")
        has_uncommitted = dir_count > 0 and not files.is_committed(
            self.spark, self._folder(dir_count - 1)
        )
        return dir_count - has_uncommitted

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_since(0).drop(INCREMENT)

    def read_since(self, first: int) -> DataFrame:
        """Read committed rows from increment ``first`` onward, with the ``increment`` column."""
        paths = [
            self._folder(increment) for increment in range(first, self.increments())
        ]
        if not paths:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        schema = StructType.fromJson(files.read_json(self.spark, self._schema_file()))
        reader = self.spark.read.schema(schema.add(INCREMENT, "long"))
        return reader.option("basePath", self.path).parquet(*paths).select(schema.names)

    def write(self, rows: DataFrame) -> None:
        """Append rows as the next increment."""
        increment = self.increments()
        if increment == 0:
            files.write_json(self.spark, self._schema_file(), rows.schema.jsonValue())
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        write_table(rows, self._folder(increment), partition_by=self.partition_by)

    def _folder(self, increment: int) -> str:
        return files.join(self.path, f"{INCREMENT}={increment}")

    def _schema_file(self) -> str:
        return files.join(self.path, "_schema.json")


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, taken from the latest increment containing it.

    Increments contain only changed rows, with a full snapshot every ``SNAPSHOT_EVERY`` increments.
    Reads start at the latest snapshot, so their cost does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        last_increment = max(self.increments() - 1, 0)
        last_snapshot = last_increment - last_increment % SNAPSHOT_EVERY
        versions_df = self.read_since(last_snapshot)
        return (
            versions_df.drop(INCREMENT)
            if last_snapshot == last_increment
            else self._latest(versions_df)
        )

    def write(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        increment = self.increments()
        if increment > 0 and increment % SNAPSHOT_EVERY == 0:
            existing_df = self.read_since(increment - SNAPSHOT_EVERY)
            rows = self._latest(
                existing_df.unionByName(rows.withColumn(INCREMENT, F.lit(increment)))
            )
        super().write(rows)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc(INCREMENT))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", INCREMENT)
        )
