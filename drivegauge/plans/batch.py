"""The main batch job, and a fault injection drill that runs it on corrupted data.

Each stage reads the table written by the previous one. This limits recomputation after an executor
failure, gives the detectors a columnar input for repeated scans, and provides checkpoints to resume
from. Each row is written five times, including exports, so all large tables are compressed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.operators.cleaning import drop_incomplete, deduplicate_stored_readings
from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import Detectors, FittedDetectors
from drivegauge.operators.faults import corrupt
from drivegauge.operators.quality import QualityReport
from drivegauge.operators.rolling import WindowFrame
from drivegauge.operators.root_cause import label_root_causes
from drivegauge.operators.timeseries import (
    build_features,
    restore_derived_features,
    drop_derived_features,
)
from drivegauge.plans.stages import Stage, StageRecord, build_audit_table, run_stages
from drivegauge.schema import IS_COPY, POSITION, ROW_ID
from drivegauge.session import run_concurrently
from drivegauge.sources import files
from drivegauge.sources.feed import read_feed
from drivegauge.sources.tables import require_path, save_and_reload, write_table


@dataclass(frozen=True)
class BatchResult:
    """The result of a completed batch run.

    Attributes:
        labelled: The final table, with typed columns.
        final_rows: The row count of the final table.
        dq_score: The overall data quality score of the input, or None if it was empty.
        stages: The audit record for each stage.
        output_paths: The output paths, keyed by name.
    """

    labelled: DataFrame
    final_rows: int
    dq_score: float | None
    stages: list[StageRecord]
    output_paths: dict[str, str]


def run_batch_job(
    spark: SparkSession,
    source: str,
    output: str,
    contamination: float = 0.1,
    z_threshold: float = 3.0,
    resume: bool = False,
    stop_after: str | None = None,
    plain_csv: bool = False,
) -> BatchResult | None:
    """Validate and clean a feed, derive features, detect anomalies and label root causes.

    A low quality score is reported but does not reject any data. A run overwrites previous results
    in ``output``, unless ``resume`` is set to continue the previous run. Returns None if
    ``stop_after`` names a stage before the last. The CSV exports of readings are gzipped, unless
    ``plain_csv`` is set.
    """
    require_path(spark, source)
    read_input = partial(read_feed, spark, source)
    job = _BatchJob(spark, read_input, output, contamination, z_threshold, plain_csv)
    return job.run([], {"source": files.fingerprint(spark, source)}, resume, stop_after)


def run_fault_drill(
    spark: SparkSession,
    source: str,
    output: str,
    seed: int = 42,
    contamination: float = 0.1,
    z_threshold: float = 3.0,
    resume: bool = False,
    stop_after: str | None = None,
    plain_csv: bool = False,
) -> BatchResult | None:
    """Inject faults into valid readings and run the batch job on the result.

    Both the original and corrupted inputs are saved. The shuffled ``position`` simulates arrival
    order, and ``row_id`` identifies the original row.
    """
    original_df = coerce(read_feed(spark, source))
    corrupted_path = get_stage_table_path(output, "damaged")

    def read_corrupted() -> DataFrame:
        return spark.read.parquet(corrupted_path).drop(IS_COPY)

    job = _BatchJob(
        spark,
        read_corrupted,
        output,
        contamination,
        z_threshold,
        plain_csv,
        row_key=POSITION,
    )
    job.outputs |= {name: files.join(output, name) for name in ("undamaged", "damaged")}

    def export_input() -> int:
        return job.export("undamaged", original_df)

    def inject_faults() -> int:
        return job.export(
            "damaged", save_and_reload(corrupt(original_df, seed), corrupted_path)
        )

    setup_stages = [
        Stage("export_input", [job.outputs["undamaged"]], export_input),
        Stage("corrupt_data", [corrupted_path, job.outputs["damaged"]], inject_faults),
    ]
    settings = {"source": files.fingerprint(spark, source), "seed": seed}
    return job.run(setup_stages, settings, resume, stop_after)


def get_stage_table_path(output: str, name: str) -> str:
    """Return the path of an intermediate table, such as ``cleaned``, ``features`` or ``scored``."""
    return files.join(output, "stages", name)


class _BatchJob:
    """Five-stage pipeline that transforms a raw table into labelled rows."""

    def __init__(
        self,
        spark: SparkSession,
        read_input: Callable[[], DataFrame],
        output: str,
        contamination: float,
        z_threshold: float,
        plain_csv: bool,
        row_key: str = ROW_ID,
    ):
        self.spark = spark
        self.folder = output
        self.row_key = row_key
        self.plain_csv = plain_csv
        self._input = cache(read_input)
        self.settings = {"contamination": contamination, "z_threshold": z_threshold}
        self.detectors = Detectors.of(**self.settings, row_key=row_key)
        output_names = (
            "dq_scores",
            "cleaned",
            "labelled",
            "stage_metrics",
            "stage_audit",
            "models",
        )
        self.outputs = {name: files.join(output, name) for name in output_names}
        stage_table_names = ("cleaned", "features", "scored")
        self.tables = {
            name: get_stage_table_path(output, name) for name in stage_table_names
        }

    def run(
        self,
        setup_stages: Sequence[Stage],
        settings: dict,
        resume: bool,
        stop_after: str | None,
    ) -> BatchResult | None:
        """Run ``setup_stages``, followed by the main pipeline stages."""
        outputs, tables = self.outputs, self.tables
        model_paths = FittedDetectors.paths(outputs["models"])
        stages = [
            *setup_stages,
            Stage("validate_data", [outputs["dq_scores"]], self._validate),
            Stage("clean_data", [tables["cleaned"], outputs["cleaned"]], self._clean),
            Stage("feature_engineering", [tables["features"]], self._add_features),
            Stage("anomaly_detection", [tables["scored"]], self._detect, model_paths),
            Stage("root_cause", [outputs["labelled"]], self._label),
        ]
        settings = settings | self.settings
        records = run_stages(
            self.spark, stages, self.folder, settings, resume, stop_after
        )
        return self._report(records) if len(records) == len(stages) else None

    def export(self, name: str, materialized_df: DataFrame) -> int:
        """Write a materialized DataFrame to the named CSV output and return its row count."""
        write_table(
            materialized_df, self.outputs[name], "csv", compact=not self.plain_csv
        )
        return materialized_df.count()

    def _save(self, name: str, rows: DataFrame) -> DataFrame:
        return save_and_reload(rows, self.tables[name], compact=True)

    def _saved(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables[name])

    def _validate(self) -> int:
        raw_df = self._input()
        scores_df = QualityReport(raw_df, ignore=(ROW_ID, self.row_key)).scores()
        write_table(scores_df, self.outputs["dq_scores"], "csv")
        return raw_df.count()

    def _clean(self) -> int:
        deduplicated_df = self._save(
            "cleaned", deduplicate_stored_readings(self._input(), self.row_key)
        )
        return self.export("cleaned", drop_incomplete(deduplicated_df))

    def _add_features(self) -> int:
        cleaned_df = drop_incomplete(self._saved("cleaned"))
        features_df = build_features(cleaned_df, WindowFrame(row_key=self.row_key))
        return self._save("features", drop_derived_features(features_df)).count()

    def _detect(self) -> int:
        features_df = restore_derived_features(self._saved("features"))
        fitted_detectors, scored_df = self.detectors.fit_and_score(
            features_df, partial(self._save, "scored")
        )
        fitted_detectors.save(self.spark, self.outputs["models"])
        return scored_df.count()

    def _label(self) -> int:
        return self.export("labelled", self._labelled)

    @cached_property
    def _labelled(self) -> DataFrame:
        """Scored rows with flags and labels. The projection is cheap, so it is not materialized."""
        fitted_detectors = FittedDetectors.load(self.spark, self.outputs["models"])
        return label_root_causes(fitted_detectors.flag(self._saved("scored")))

    def _report(self, records: list[StageRecord]) -> BatchResult:
        audit_df = build_audit_table(self.spark, records)
        metrics_df = audit_df.select(
            "stage", "seconds", F.col("row_count").alias("rows")
        )
        scores_reader = self.spark.read.schema("component string, score double").option(
            "header", True
        )
        *_, component_scores = run_concurrently(
            self.spark,
            partial(write_table, audit_df, self.outputs["stage_audit"]),
            partial(write_table, metrics_df, self.outputs["stage_metrics"], "csv"),
            scores_reader.csv(self.outputs["dq_scores"]).collect,
        )
        dq_score = dict(component_scores)["overall_dq_score"]
        return BatchResult(
            self._labelled, records[-1].row_count, dq_score, records, self.outputs
        )
