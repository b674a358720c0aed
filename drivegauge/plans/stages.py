"""Track a job's completed stages so that an interrupted job can resume."""

import logging
import time
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from drivegauge.sources import files, models
from drivegauge.sources.tables import create_local_dataframe

AUDIT_SCHEMA = (
    "stage string, stage_no int, attempt int, row_count bigint, seconds double"
)

_log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A step that writes tables to ``outputs``, saves any ``models`` and returns its row count."""

    name: str
    outputs: Sequence[str]
    run: Callable[[], int]
    models: Sequence[str] = ()

    def is_intact(self, spark: SparkSession) -> bool:
        """Return whether all of the stage's tables and models exist and are fully written."""
        tables_committed = all(files.is_committed(spark, path) for path in self.outputs)
        return tables_committed and all(
            models.is_saved(spark, path) for path in self.models
        )


class StageRecord(NamedTuple):
    """Audit record for a completed stage. ``attempt`` is the 1-based job attempt that completed it."""

    stage: str
    stage_no: int
    attempt: int
    row_count: int
    seconds: float


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    output_dir: str,
    settings: dict[str, Any],
    resume: bool = False,
    stop_after: str | None = None,
) -> list[StageRecord]:
    """Run stages in order through ``stop_after``, recording each completion in ``output_dir``.

    With ``resume``, execution starts at the first stage with a missing record or incomplete
    outputs. A record is written only after its outputs, so a partial write is never treated as
    complete. Each stage has its own record file, so a corrupt record does not invalidate earlier
    stages. Resuming with different ``settings`` is an error, because it would mix two runs.
    """
    stage_names = [stage.name for stage in stages]
    if stop_after not in (None, *stage_names):
        raise ValueError(
            f"Cannot stop after {stop_after!r}: the stages are {stage_names}"
        )
    stop_index = stage_names.index(stop_after) + 1 if stop_after else len(stages)
    attempt_file = files.join(output_dir, "_progress", "attempt.json")
    record_files = [
        files.join(output_dir, "_progress", f"{name}.json") for name in stage_names
    ]
    attempt, records = 1, []
    if resume:
        saved_entries = [files.read_json(spark, path) for path in record_files]
        previous_attempts = [
            entry["record"]["attempt"] for entry in saved_entries if entry
        ]
        attempt = (
            max([files.read_json(spark, attempt_file) or 0, *previous_attempts]) + 1
        )
        records = _get_resumable_records(spark, stages, saved_entries, settings)

    # Invalidate stale records so their stages don't look complete if this attempt is interrupted too.
    for path in record_files[len(records) :]:
        if files.exists(spark, path):
            files.write_json(spark, path, None)
    files.write_json(spark, attempt_file, attempt)
    for stage in stages[len(records) : stop_index]:
        start_time = time.perf_counter()
        row_count = stage.run()
        seconds = round(time.perf_counter() - start_time, 3)
        record = StageRecord(stage.name, len(records) + 1, attempt, row_count, seconds)
        entry = {"settings": settings, "record": record._asdict()}
        files.write_json(spark, record_files[len(records)], entry)
        records.append(record)
        _log.info("Finished %s: %d rows in %.1f s", stage.name, row_count, seconds)
    return records


def build_audit_table(spark: SparkSession, records: Sequence[StageRecord]) -> DataFrame:
    """Return the stage records as a single-partition DataFrame."""
    return create_local_dataframe(spark, records, AUDIT_SCHEMA).coalesce(1)


def _get_resumable_records(
    spark: SparkSession,
    stages: Sequence[Stage],
    saved_entries: list[dict | None],
    settings: dict[str, Any],
) -> list[StageRecord]:
    """Return the records preceding the first stage with a missing record or incomplete output."""
    valid_records = []
    for stage, entry in zip(stages, saved_entries):
        if entry and entry["settings"] != settings:
            raise ValueError(
                f"Cannot resume with {settings}: the run had {entry['settings']}"
            )
        if not entry or not stage.is_intact(spark):
            break
        valid_records.append(StageRecord(**entry["record"]))
    return valid_records
