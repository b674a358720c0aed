"""Run this package's batch functions on the executors, in chunks of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from drivegauge.llm.frames import sanitize_text
from drivegauge.sources import files
from drivegauge.sources.scratch import new_scratch_path

Columns = Mapping[str, Any]

# Approximate amount of text a task processes at a time. A longer text is never split.
CHUNK_BYTES = 1 << 20

_applications_with_package: set[str] = set()


def annotate_texts(
    df: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``batch_fn`` to arrays of texts.

    Only the text column is sent to the Python workers, and only the new columns are sent back.
    """
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in _pieces(texts):
                yield pa.record_batch(
                    batch_fn(texts[chunk]), schema=output_schema
                ).to_struct_array()
            _release_freed_memory()

    result = annotate_udf(sanitize_text(text_col))
    return df.withColumns({name: result[name] for name in output_schema.names})


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map ``batch_fn`` over batches of ``df``, whose ``text`` column must not be null."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _pieces(batch["text"]):
                for columns in batch_fn(batch[chunk]):
                    yield pa.record_batch(columns, schema=output_schema)
            _release_freed_memory()

    return df.mapInArrow(map_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application.

    Imported modules, unlike pickled ones, keep their tokenizers and caches across tasks.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.get_qualified_uri(spark, path))
    _applications_with_package.add(sc.applicationId)


def _release_freed_memory() -> None:
    """Return unused Arrow and malloc memory to the OS.

    Workers are reused across tasks, and both allocators would otherwise retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _pieces(texts: pa.Array) -> Iterator[slice]:
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
