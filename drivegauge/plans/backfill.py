"""Backfill the batch job's output with late-arriving data, without refitting the detectors.

A late reading falls within the rolling windows of the readings just after it. Features, scores and
labels are computed only for the late and affected rows, then committed as a single increment
alongside the batch job's tables.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivegauge.functions.numeric import holds
from drivegauge.operators.cleaning import drop_incomplete
from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import FittedDetectors
from drivegauge.operators.joins import lookup_join, mark_candidates
from drivegauge.operators.rolling import WindowFrame
from drivegauge.operators.root_cause import label_root_causes
from drivegauge.operators.timeseries import rebuild_affected_features
from drivegauge.plans.batch import get_stage_table_path
from drivegauge.plans.late_data import (
    MAIN_SOURCE,
    filter_by_hours,
    add_hour_flag,
    get_new_key_records,
    count_rows_per_hour,
)
from drivegauge.schema import ROW_ID, WRITE_LATENCY, column
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.increments import INCREMENT, AppendTable
from drivegauge.sources.scratch import materialize, temporary

# Sequence number: 0 for the main feed, 1+ for deliveries. Lower numbers sort first on timestamp ties.
_DELIVERY_COLUMN = "_delivery"
_FRAME = WindowFrame(order_by=("event_ts", _DELIVERY_COLUMN))
_ROW_KEY_COLUMNS = [_DELIVERY_COLUMN, ROW_ID]


def run_backfill(spark: SparkSession, source: str, output: str, name: str) -> None:
    """Apply a late delivery to the output of a completed batch job. This is idempotent."""
    LabelledReadings(spark, output).backfill(read_feed(spark, source), name)


class LabelledReadings:
    """The labelled output of a completed batch job, with all backfills applied.

    Raises ``NotFittedError`` if the output folder has no saved detectors. Rerunning the batch job
    from scratch invalidates earlier backfills.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._detectors = FittedDetectors.load(spark, files.join(output, "models"))
        self._main = spark.read.parquet(get_stage_table_path(output, "cleaned"))
        self._scored = spark.read.parquet(get_stage_table_path(output, "scored"))
        # Spark generates unique file names per write, which scopes backfills to one job run.
        run_id = PurePosixPath(min(self._scored.inputFiles())).name.partition(".")[0]
        self.changes = AppendTable(spark, files.join(output, "backfills", run_id))

    def read(self) -> DataFrame:
        """Return all rows with ``source`` and ``change_type`` (inserted, updated or unchanged)."""
        labelled_df = _tag_main_feed(
            label_root_causes(self._detectors.flag(self._scored))
        )
        main_df = labelled_df.withColumn("change_type", F.lit("unchanged"))
        if not self.changes.increments():
            return main_df.drop(_DELIVERY_COLUMN)
        changed_df = drop_incomplete(self._latest_changes())
        unchanged_df = _drop_superseded_rows(
            main_df, changed_df.filter(F.col(_DELIVERY_COLUMN) == 0)
        )
        return unchanged_df.unionByName(changed_df).drop(_DELIVERY_COLUMN)

    def backfill(self, delivery_df: DataFrame, source: str) -> None:
        """Insert rows with new keys and recompute the rows whose rolling windows include them."""
        delivery_number = self.changes.increments() + 1
        existing_df = _tag_main_feed(self._main)
        if delivery_number > 1:
            backfilled_df = self._latest_changes().filter(F.col(_DELIVERY_COLUMN) > 0)
            existing_df = existing_df.unionByName(
                backfilled_df.select(*map(column, existing_df.columns))
            )
        typed_df = coerce(delivery_df)
        deduplicated_df = get_new_key_records(
            typed_df, existing_df, count_rows_per_hour(typed_df)
        )
        lineage_columns = {
            "source": F.lit(source),
            _DELIVERY_COLUMN: F.lit(delivery_number),
        }
        aligned_df = deduplicated_df.withColumns(lineage_columns).to(
            existing_df.schema.toNullable()
        )
        with temporary(aligned_df, "late-rows") as new_df:
            if new_df.isEmpty():
                return
            readings_df = drop_incomplete(existing_df)
            late_df = drop_incomplete(new_df)
            hours = _expand_hours_for_window(
                count_rows_per_hour(late_df), count_rows_per_hour(readings_df)
            )
            context_df = filter_by_hours(readings_df, hours).unionByName(late_df)
            features_df = rebuild_affected_features(
                context_df, F.col(_DELIVERY_COLUMN) == delivery_number, _FRAME
            )
            labelled_df = label_root_causes(
                self._detectors.transform(features_df, own_medians=False)
            )
            change_type = F.when(F.col(_DELIVERY_COLUMN) > 0, "inserted").otherwise(
                "updated"
            )
            incomplete_df = new_df.filter(F.isnull(WRITE_LATENCY))
            changes_df = labelled_df.unionByName(
                incomplete_df, allowMissingColumns=True
            )
            self.changes.write(changes_df.withColumn("change_type", change_type))

    def _latest_changes(self) -> DataFrame:
        if self.changes.increments() == 1:
            return self.changes.read()
        version_rank = F.row_number().over(
            Window.partitionBy(_ROW_KEY_COLUMNS).orderBy(F.desc(INCREMENT))
        )
        versions_df = self.changes.read_since(0).withColumn("_age", version_rank)
        return versions_df.filter(F.col("_age") == 1).drop("_age", INCREMENT)


def _tag_main_feed(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(MAIN_SOURCE).alias("source"), F.lit(0).alias(_DELIVERY_COLUMN), "*"
    )


def _drop_superseded_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the rows of ``existing_df`` that have no newer version in ``updates_df``.

    Rows that an hour filter or a bitmap of updated IDs shows to be unchanged are kept without a
    shuffle. The remaining candidates are compared by ID only. Few are false positives, so their
    IDs can be broadcast even when the updated IDs far exceed the broadcast limit.
    """
    id_hash = F.xxhash64(ROW_ID)
    hour_flagged_df = add_hour_flag(
        existing_df, count_rows_per_hour(updates_df), "_touched"
    )
    flagged_df = mark_candidates(
        hour_flagged_df, id_hash, updates_df.select(id_hash), "_listed"
    )
    is_candidate = holds(F.col("_touched") & F.col("_listed"))
    candidates_df = flagged_df.filter(is_candidate)
    retained_ids_df = materialize(
        candidates_df.select(ROW_ID).subtract(updates_df.select(ROW_ID)), "staying-ids"
    )
    retained_df = lookup_join(candidates_df, retained_ids_df, [ROW_ID], ROW_ID, "inner")
    return (
        flagged_df.filter(~is_candidate)
        .unionByName(retained_df)
        .drop("_touched", "_listed")
    )


def _expand_hours_for_window(
    affected_hours: Collection[int], hourly_counts: Mapping[int, int]
) -> set[int]:
    """Expand each affected hour in both directions to cover enough existing rows to fill a window.

    The result covers the window frames of the new rows and every frame that includes a new row.
    """
    hours = sorted(hourly_counts)
    required_hours = set(affected_hours)
    for hour in affected_hours:
        preceding = range(bisect_left(hours, hour) - 1, -1, -1)
        following = range(bisect_right(hours, hour), len(hours))
        for indices in (preceding, following):
            row_count = 0
            for index in indices:
                if row_count >= _FRAME.rows - 1:
                    break
                required_hours.add(hours[index])
                row_count += hourly_counts[hours[index]]
    return required_hours
