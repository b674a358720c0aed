"""Backfill a streaming job from a stored table."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.schema import ROW_ID
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.scratch import temporary_folder
from drivegauge.streaming.job import StreamJob


def replay(
    df: DataFrame, job: StreamJob, order: Column | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay ``df`` through a job in roughly equal batches and return the job's output table.

    Rows are split into ``deliveries`` batches by ``order``, a non-null numeric column that defaults
    to the row id. The query is started and stopped for each batch, so every run after the first
    resumes from the checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    batches = _split(df, F.col(ROW_ID) if order is None else order, deliveries)
    with temporary_folder(spark, "landing") as landing_dir:
        # The file source ignores underscore-prefixed names, so each batch is hidden until renamed.
        staging_paths = [
            files.join(landing_dir, f"_delivery-{index}")
            for index in range(len(batches))
        ]
        write_tasks = [
            partial(batch_df.write.parquet, path)
            for batch_df, path in zip(batches, staging_paths)
        ]
        run_concurrently(spark, *write_tasks)
        for index, path in enumerate(staging_paths):
            files.rename(spark, path, files.join(landing_dir, f"delivery-{index}"))
            job.start(landing_dir).awaitTermination()
    return job.read()


def _split(df: DataFrame, order: Column, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into contiguous, non-overlapping ranges of ``order`` that cover all rows."""
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = df.agg(F.percentile_approx(order, quantiles, 100)).first()[0] or []
    batches = []
    for lower, upper in pairwise([None, *upper_bounds[:-1], None]):
        batch_df = df if lower is None else df.filter(order > lower)
        batches.append(batch_df if upper is None else batch_df.filter(order <= upper))
    return batches
