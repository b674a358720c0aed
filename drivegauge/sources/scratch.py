"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from drivegauge.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("steps", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which every executor can reach."""
    return files.join(_get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    The copy survives executor loss. Parquet gives downstream reads column pruning and gives the
    optimizer accurate size statistics. The copy is deleted when the application exits.
    """
    if stack := _cleanup_stack.get():
        return stack.enter_context(temporary(df, label))
    scratch_path = new_scratch_path(df.sparkSession, label)
    materialized_df = _save(df, scratch_path)
    fs, hadoop_path = files.resolve_path(df.sparkSession, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


def materialize_result(
    compute: Callable[[], DataFrame], label: str = "rows"
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediates it materialized."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            result = compute()
        finally:
            _cleanup_stack.reset(token)
        return materialize(result, label)


@contextmanager
def temporary(df: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the context exits."""
    with temporary_folder(df.sparkSession, label) as scratch_path:
        yield _save(df, scratch_path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the context exits."""
    scratch_path = new_scratch_path(spark, label)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = files.resolve_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return files.join(configured_dir, f"drivegauge-{sc.applicationId}")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="drivegauge-"))
    return sc.getCheckpointDir()
