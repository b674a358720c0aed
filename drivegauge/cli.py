"""Run jobs from a shell or a scheduler. Each job prints a JSON summary on completion."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from drivegauge.operators.coercion import coerce
from drivegauge.operators.detectors import Detectors, FittedDetectors
from drivegauge.plans import (
    analysis,
    batch,
    dashboard,
    datasets,
    reports,
    scoring,
    warehouse,
)
from drivegauge.plans.backfill import run_backfill
from drivegauge.plans.late_data import apply_delivery
from drivegauge.plans.tuning import run_forest_tuning
from drivegauge.queries.catalog import discover_queries
from drivegauge.session import get_session
from drivegauge.sources.feed import read_feed
from drivegauge.sources.models import NotFittedError
from drivegauge.sources.tables import require_path, save_and_reload
from drivegauge.streaming.alerts import SlowWriteAlerts
from drivegauge.streaming.ingest import CleanIngest
from drivegauge.streaming.job import StreamJob
from drivegauge.streaming.monitors import CauseTimeline, QualityMonitor
from drivegauge.streaming.scoring import STREAM_FEATURES, AnomalyScoring
from drivegauge.streaming.spikes import DeviceSpikes

_OPTIONS = {
    "--contamination": {
        "type": float,
        "help": "share of rows that the forest flags (0.1)",
    },
    "--z-threshold": {
        "type": float,
        "help": "deviations beyond which a row is flagged (3)",
    },
    "--seed": {"type": int, "help": "fixes the random draws (42)"},
    "--resume": {"action": "store_true", "help": "continue the stopped run in OUTPUT"},
    "--stop-after": {"metavar": "STAGE", "help": "end once this stage is saved"},
    "--plain-csv": {
        "action": "store_true",
        "help": "do not gzip the exported readings",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "later times count as future ones (now)",
    },
    "--file-format": {
        "choices": ["parquet", "csv"],
        "help": "of published tables (parquet)",
    },
    "--columns": {"nargs": "+", "help": "columns whose distribution to report"},
    "--for-stream": {
        "action": "store_true",
        "help": "leave out the features that a stream lacks",
    },
    "--settings": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "forest options by name",
    },
    "--models": {"required": True, "help": "folder that the train job wrote"},
    "--name": {
        "required": True,
        "help": "name of this delivery; all but 'raw' count as late",
    },
    "--query": {
        "required": True,
        "metavar": "NAME",
        "help": "a function in drivegauge.queries",
    },
    "--runs": {"required": True, "help": "table of test runs"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '5 minutes' (stop when idle)",
    },
    "--conf": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "overrides a Spark setting",
    },
}
_DETECTOR = ("--contamination", "--z-threshold")
_RESTART = ("--resume", "--stop-after")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = parse(argv)
    settings = dict(setting.split("=", 1) for setting in options.pop("conf", []))
    try:
        print(json.dumps(run(get_session(settings=settings), options), indent=2))
    except (FileNotFoundError, FileExistsError, NotFittedError, ValueError) as exc:
        raise SystemExit(f"drivegauge: {exc}") from exc


def parse(argv: Sequence[str] | None = None) -> dict[str, Any]:
    """Parse the selected ``job`` and its arguments. Omitted options use the job's defaults."""
    commands = {
        "batch": (batch.run_batch_job, *_DETECTOR, *_RESTART, "--plain-csv"),
        "backfill": (run_backfill, "--name"),
        "drill": (
            batch.run_fault_drill,
            "--seed",
            *_DETECTOR,
            *_RESTART,
            "--plain-csv",
        ),
        "analyze": (analysis.run_analysis, *_DETECTOR, "--as-of", "--file-format"),
        "dashboard": (dashboard.run_dashboard,),
        "star": (warehouse.run_star_schema, *_DETECTOR),
        "sorted-fact": (warehouse.run_sorted_fact_export,),
        "runs": (reports.run_test_run_report, "--runs"),
        "quality": (reports.run_quality_report, "--as-of"),
        "profile": (reports.run_profile, "--columns"),
        "ingest": (datasets.run_csv_ingest,),
        "clean": (datasets.run_cleaning,),
        "corrupt": (datasets.run_corrupt_dataset, "--seed"),
        "train": (_run_train, *_DETECTOR, "--seed", "--for-stream"),
        "score": (_run_score, "--models"),
        "tune": (run_forest_tuning, "--settings"),
        "drift": (_run_drift, "--models"),
        "merge": (apply_delivery, "--name"),
        "query": (_run_query, "--query"),
        "stream-clean": (_make_stream_command(CleanIngest), "--every"),
        "stream-quality": (_make_stream_command(QualityMonitor), "--every"),
        "stream-timeline": (_make_stream_command(CauseTimeline), "--every"),
        "stream-alerts": (_make_stream_command(SlowWriteAlerts), "--runs", "--every"),
        "stream-scores": (_make_stream_command(AnomalyScoring), "--models", "--every"),
        "stream-spikes": (_make_stream_command(DeviceSpikes), "--every"),
    }
    parser = argparse.ArgumentParser("drivegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, *flags) in commands.items():
        summary = job.__doc__.partition(".")[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("source", help="table or folder to read")
        subparser.add_argument("output", help="folder to write to")
        for flag in (*flags, "--conf"):
            subparser.add_argument(flag, **_OPTIONS[flag])
        subparser.set_defaults(job=job)
    return vars(parser.parse_args(argv))


def run(spark: SparkSession, options: dict[str, Any]) -> dict[str, Any]:
    """Run a parsed command and summarise its result."""
    job_kwargs = {name: value for name, value in options.items() if name != "job"}
    match options["job"](spark, **job_kwargs):
        case batch.BatchResult() as result:
            return {
                "final_rows": result.final_rows,
                "dq_score": result.dq_score,
                "stages": [record._asdict() for record in result.stages],
                "output_paths": result.output_paths,
            }
        case datasets.CorruptedDataset(row_count=row_count) | int(row_count):
            return {"final_rows": row_count, "output": options["output"]}
        case _:
            return {"output": options["output"]}


def _run_train(
    spark: SparkSession,
    source: str,
    output: str,
    for_stream: bool = False,
    **settings: Any,
) -> None:
    """Fit both detectors on a table of readings and save them."""
    detectors = Detectors.of(STREAM_FEATURES if for_stream else None, **settings)
    scoring.train(coerce(read_feed(spark, source)), output, detectors)


def _run_score(spark: SparkSession, source: str, output: str, models: str) -> int:
    """Clean a new batch and score it with saved detectors."""
    return save_and_reload(
        scoring.score_batch(read_feed(spark, source), models), output
    ).count()


def _run_drift(spark: SparkSession, source: str, output: str, models: str) -> int:
    """Measure a feed's drift from the baselines of saved detectors."""
    _, zscore_path = FittedDetectors.paths(models)
    drift_df = scoring.measure_drift(coerce(read_feed(spark, source)), zscore_path)
    return save_and_reload(drift_df, output).count()


def _run_query(spark: SparkSession, source: str, output: str, query: str) -> int:
    """Run a named query against a data directory and save the result."""
    queries = discover_queries()
    if query not in queries:
        raise ValueError(
            f"No query is named {query!r}: choose from {', '.join(sorted(queries))}"
        )
    require_path(spark, source)
    return save_and_reload(queries[query](spark, source), output).count()


def _make_stream_command(job_class: type[StreamJob]) -> Callable[..., None]:
    def run_stream(
        spark: SparkSession,
        source: str,
        output: str,
        every: str | None = None,
        **inputs: str,
    ) -> None:
        job_class(spark, output, **inputs).start(source, every).awaitTermination()

    run_stream.__doc__ = job_class.__doc__
    return run_stream
