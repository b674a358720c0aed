"""Read and write indexed WARC archives.

The index is a table with the ``file``, ``offset``, ``length``, ``url`` and ``payload_digest`` of
every record. Records are selected by filtering it. Their byte ranges are then sorted and coalesced,
so dense selections need only a few large requests and sparse ones read little unneeded data.

Tasks access the archives through PyArrow's file systems: shared mounts, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivegauge.llm import warc_format
from drivegauge.llm.frames import sanitize_text
from drivegauge.llm.tasks import arrow_schema, ship_package
from drivegauge.llm.warc_format import Capture
from drivegauge.operators.joins import lookup_join
from drivegauge.schema import column
from drivegauge.sources import files
from drivegauge.sources.scratch import materialize, temporary

_METADATA_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string"
INDEX_SCHEMA = f"file string, offset long, length long, {_METADATA_SCHEMA}"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

_BATCH_ROWS = 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new ``output_dir``, then save and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the response and the
    others become revisits. Null ids sort lowest, and tied rows are all responses. The index stores
    URLs unchanged, including nulls. Other columns are ignored; empty input yields an empty index.

    Each task attempt writes separate files, and the index references only files from committed
    attempts, so an executor failure cannot drop or duplicate records.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    payload = sanitize_text(html_col).cast("binary")
    payloads_df = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        payload.alias("payload"),
    ).withColumn("payload_digest", F.sha1("payload"))
    duplicate_digests_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.count("*").alias("rows"), F.max(F.struct("page_id", "url")).alias("last")
        )
        .filter(F.col("rows") > 1)
        .selectExpr(
            "payload_digest", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    archive_dir = files.get_qualified_uri(spark, files.join(output_dir, "archives"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iter = (row for batch in batches for row in batch.to_pylist())
        for first_row in row_iter:
            entries = _write_file(
                chain([first_row], row_iter),
                archive_dir,
                file_bytes,
                date,
                compression_level,
            )
            yield from _to_record_batches(entries, schema)

    ship_package(spark)
    with temporary(duplicate_digests_df, "repeated-payloads") as originals_df:
        joined_df = lookup_join(
            payloads_df, originals_df, ["payload_digest"], spread_by="page_id"
        )
        joined_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            files.join(output_dir, "index")
        )
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the index that ``write_archives`` saved under ``base_dir``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(files.join(base_dir, "index"))


def index_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Index the ``.warc.gz`` files in a directory, streaming each file through one task."""
    files_df = spark.read.load(archive_dir, "binaryFile", pathGlobFilter="*.warc.gz")
    schema = arrow_schema(INDEX_SCHEMA)

    def iter_entries(path: str) -> Iterator[dict]:
        with _open(path) as stream:
            for offset, length, record in warc_format.scan(stream):
                metadata = record._replace(payload=None)._asdict()
                yield {"file": path, "offset": offset, "length": length, **metadata}

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                yield from _to_record_batches(iter_entries(path), schema)

    ship_package(spark)
    file_uri = F.concat(
        F.lit(files.join(files.get_qualified_uri(spark, archive_dir), "")),
        "_metadata.file_name",
    )
    return files_df.select(file_uri.alias("file")).mapInArrow(
        index_partition, INDEX_SCHEMA
    )


def plan_reads(
    index_df: DataFrame, max_gap_bytes: int = 64 << 10, range_bytes: int = 2 << 20
) -> DataFrame:
    """Coalesce index entries into range reads: ``file``, ``start``, ``end`` and ``records``.

    A read spans gaps of up to ``max_gap_bytes``. Its records all start within one stripe of
    ``range_bytes``, which bounds its size and lets tasks read a large file in parallel.
    """
    stripe = F.floor(F.col("offset") / range_bytes)
    stripe_window = Window.partitionBy("file", "stripe").orderBy("offset")
    end = F.col("offset") + F.col("length")
    is_after_gap = F.col("offset") - F.lag(end).over(stripe_window) > max_gap_bytes
    return (
        index_df.select("file", "offset", "length", "url", stripe.alias("stripe"))
        .withColumn("after_gap", is_after_gap)
        .withColumn("gaps", F.count_if("after_gap").over(stripe_window))
        .groupBy("file", "stripe", "gaps")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length", "url"))).alias(
                "records"
            ),
        )
        .drop("stripe", "gaps")
    )


def read_records(
    index_df: DataFrame, max_gap_bytes: int = 64 << 10, range_bytes: int = 2 << 20
) -> DataFrame:
    """Read the record for each index entry, as ``RECORD_SCHEMA``. Revisits have a null payload.

    Payloads are verified against their digests. A corrupt record fails the query with an error
    that reports its file and offset.
    """
    spark = index_df.sparkSession
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_struct_array():
                yield from _to_record_batches(_read_range(**byte_range.as_py()), schema)

    ship_package(spark)
    # Plan rows are tiny relative to the data they fetch, so Spark must not coalesce the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = plan_reads(index_df, max_gap_bytes, range_bytes).repartition(
        num_partitions, "file", "start"
    )
    return ranges_df.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame,
    responses: DataFrame | None = None,
    columns: Sequence[str] = ("payload",),
) -> DataFrame:
    """Fill each revisit's ``columns`` from a response with the same digest, or null if unmatched.

    Responses are looked up in ``responses``, which defaults to ``records``. Both are scanned more
    than once, so pass materialized tables. Only revisits and their responses are joined.
    """
    is_revisit = F.col("record_type") == "revisit"
    join_keys = ["payload_digest"]
    revisits_df = records.filter(is_revisit).drop(*columns)
    responses = records if responses is None else responses
    candidates_df = responses.filter(~is_revisit).select(*join_keys, *columns)
    with temporary(revisits_df.select(join_keys).distinct(), "revisited") as digests_df:
        matched_df = lookup_join(
            candidates_df, digests_df, join_keys, spread_by=join_keys[0], how="inner"
        ).dropDuplicates(join_keys)
        originals_df = materialize(matched_df, "originals")
    return records.filter(~is_revisit).unionByName(
        lookup_join(revisits_df, originals_df, join_keys, join_keys[0])
    )


def _write_file(
    rows: Iterator[dict],
    archive_dir: str,
    file_bytes: int,
    date: str,
    compression_level: int,
) -> Iterator[dict]:
    """Write rows to a new archive until it reaches ``file_bytes``, yielding their index entries."""
    file = files.join(archive_dir, f"{uuid.uuid4().hex}.warc.gz")
    filesystem, path = _resolve_filesystem(file)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{path}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        offset = 0
        for row in rows:
            capture = Capture(row["page_id"], row["url"], row["payload_digest"])
            original = None
            if row["original_id"] not in (None, row["page_id"]):
                original = Capture(
                    row["original_id"], row["original_url"], capture.digest
                )
            length = stream.write(
                warc_format.encode(
                    capture, row["payload"], original, date, compression_level
                )
            )
            yield {
                "file": file,
                "offset": offset,
                "length": length,
                "page_id": capture.page_id,
                "url": capture.url,
                "record_type": "revisit" if original else "response",
                "refers_to": original.page_id if original else None,
                "payload_digest": capture.digest,
            }
            offset += length
            if offset >= file_bytes:
                break
    filesystem.move(f"{path}.open", path)


def _read_range(file: str, start: int, end: int, records: list[dict]) -> Iterator[dict]:
    with _open(file) as stream:
        content = stream.read_at(end - start, start)
    for entry in records:
        rel_offset = entry["offset"] - start
        try:
            record = warc_format.decode(
                content[rel_offset : rel_offset + entry["length"]]
            )
        except ValueError as error:
            raise ValueError(
                f"Damaged record in {file} at {entry['offset']}: {error}"
            ) from error
        yield record._replace(url=entry["url"])._asdict()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    row_iter = iter(rows)
    while batch := list(islice(row_iter, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _open(file: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(file)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
