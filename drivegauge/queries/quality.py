"""Data quality checks and scores for the raw feed, test runs and uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from drivegauge.operators import quality
from drivegauge.operators.coercion import coerce
from drivegauge.operators.quality_rules import QualityRules
from drivegauge.operators.runs import join_run_details
from drivegauge.plans.reports import run_quality_report
from drivegauge.queries import inputs
from drivegauge.queries import sql_views as sql
from drivegauge.schema import METRICS, TELEMETRY_COLUMNS
from drivegauge.sources.scratch import new_scratch_path
from drivegauge.sources.uploads import UploadTable


def _report(
    spark: SparkSession, data_dir: str, rules: QualityRules | None = None
) -> quality.QualityReport:
    return quality.QualityReport(
        inputs.read_raw_feed(spark, data_dir), rules, inputs.AS_OF
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and unexpected columns in each uploaded file's header."""
    return UploadTable(inputs.read_uploaded_files(spark, data_dir)).header_mismatches()


SCHEMA_CHECK_SQL = f"""
    WITH found AS (
        SELECT file_name, unnest(header) AS column_name FROM {sql.UPLOAD_LINES} WHERE is_header
    ), wanted AS (
        SELECT file_name, unnest({list(TELEMETRY_COLUMNS)}) AS column_name FROM telemetry_files
    )
    SELECT *, 'missing' AS status FROM (FROM wanted EXCEPT FROM found)
    UNION ALL
    SELECT *, 'extra' FROM (FROM found EXCEPT FROM wanted)"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw feed to numbers and UTC timestamps, setting unparseable values to null."""
    return coerce(inputs.read_raw_feed(spark, data_dir))


COERCE_TYPES_SQL = f"SELECT * FROM {sql.TYPED_FEED}"


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and failed numeric casts for each metric."""
    return _report(spark, data_dir).coercion()


def _null_flags_sql(source: str, columns: tuple[str, ...]) -> str:
    flag_exprs = ", ".join(f"{name} IS NULL AS {name}" for name in columns)
    return sql.cells(f"(SELECT row_id, {flag_exprs} FROM {source})", columns)


COERCION_REPORT_SQL = f"""
    SELECT column_name,
        count(*) FILTER (received.value) AS null_before,
        count(*) FILTER (typed.value) AS null_after,
        null_after - null_before AS bad_token_count
    FROM {_null_flags_sql("telemetry_raw", METRICS)} AS received
    JOIN {_null_flags_sql(sql.TYPED_FEED, METRICS)} AS typed USING (row_id, column_name)
    GROUP BY column_name"""


def column_null_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null count and percentage after type coercion."""
    return _report(spark, data_dir).nulls()


COLUMN_NULL_PCT_SQL = f"""
    SELECT column_name, count(*) FILTER (value) AS null_count,
        {sql.rounded_percent("count(*) FILTER (value)", "count(*)")} AS null_pct
    FROM {_null_flags_sql(sql.TYPED_FEED, TELEMETRY_COLUMNS)}
    GROUP BY column_name"""


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage for ``device_id`` and across all telemetry columns."""
    return _report(spark, data_dir).null_summary()


NULL_SUMMARY_SQL = f"""
    SELECT {sql.rounded_percent("count(*) - count(device_id)", "count(*)")} AS device_id_null_pct,
        {sql.rounded_percent(f"sum({sql.NULL_CELL_COUNT})", "20 * count(*)")} AS row_null_pct_mean
    FROM {sql.TYPED_FEED}"""


def null_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column null rates by arrival order, in buckets of 10,000 row IDs."""
    return quality.null_rates_by_bucket(coerce_types(spark, data_dir))


NULL_MAP_SQL = f"""
    SELECT floor(row_id / 10000)::BIGINT AS row_bucket, column_name, count(*) AS row_count,
        count(*) FILTER (value) AS null_count, null_count / row_count AS null_rate
    FROM {_null_flags_sql(sql.TYPED_FEED, TELEMETRY_COLUMNS)}
    GROUP BY row_bucket, column_name"""


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, duplicate (device, time) keys, and near-duplicates within 5s."""
    return _report(spark, data_dir).duplicates()


DUPLICATE_COUNTS_SQL = f"""
    SELECT count(*) AS total_rows,
        count(*) - count(DISTINCT ({sql.ALL_COLUMNS})) AS exact_duplicates,
        count(*) - count(DISTINCT (device_id, event_ts)) AS key_duplicates,
        count(device_id) FILTER (gap BETWEEN 1 AND 5000000) AS near_duplicates
    FROM (
        SELECT *, epoch_us(event_ts)
            - lag(epoch_us(event_ts)) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap
        FROM {sql.TYPED_FEED})"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each range and allowed-value rule."""
    return _report(spark, data_dir).violations()


RULE_VIOLATIONS_SQL = f"WITH feed AS {sql.TYPED_FEED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{rule_type}' AS rule_type, count(*) AS violations
    FROM feed WHERE {predicate}"""
    for rule_type, rules in (
        ("range", sql.RANGE_RULES),
        ("category", sql.CATEGORY_RULES),
    )
    for name, predicate in rules.items()
)


def timestamp_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parseable timestamps and those after the reporting period or before the year 2000."""
    return _report(spark, data_dir).timestamps()


TIMESTAMP_CHECKS_SQL = f"""
    SELECT count(*) AS total_rows, count(event_ts) AS parsed_rows,
        {sql.rounded_percent("count(event_ts)", "count(*)")} AS parsed_pct,
        count(*) FILTER (event_ts > TIMESTAMP '2025-01-01') AS future_ts,
        count(*) FILTER (event_ts < TIMESTAMP '2000-01-01') AS old_ts
    FROM {sql.TYPED_FEED}"""


def dq_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, validity, uniqueness and consistency scores, and their mean."""
    return _report(spark, data_dir).scores()


def _score_components_sql(
    ranges: str = sql.RANGE_VIOLATIONS,
    range_count: int = 9,
    categories: str = sql.CATEGORY_VIOLATIONS,
) -> str:
    return f"""
        100 * (1 - sum({sql.NULL_CELL_COUNT}) / (20 * count(*))) AS completeness,
        100 * (1 - sum({ranges}) / ({range_count} * count(*))) AS validity,
        100 * count(DISTINCT ({sql.ALL_COLUMNS})) / count(*) AS uniqueness,
        100 * (1 - sum({categories}) / (2 * count(*))) AS consistency,
        (completeness + validity + uniqueness + consistency) / 4 AS overall_dq_score"""


def _score_rows_sql(component_exprs: str) -> str:
    return f"""
        SELECT component, round_even(score, 2) AS score
        FROM (SELECT {component_exprs} FROM {sql.TYPED_FEED})
        UNPIVOT INCLUDE NULLS (score FOR component IN (COLUMNS(*)))"""


DQ_SCORE_SQL = _score_rows_sql(_score_components_sql())


def dq_score_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores for larger drives, with upper bounds on IOPS and write latency."""
    rules = QualityRules(
        ranges={
            "read_iops": (0, 1_000_000),
            "latency_write_p99_ms": (None, 150),
            "thermal_throttling_events": (0, None),
            "drive_temp_c": (0, 90),
        },
        storage_tiers=("256GB", "512GB", "1TB", "2TB"),
        soc_models=(),
    )
    return _report(spark, data_dir, rules).scores()


DQ_SCORE_CUSTOM_RULES_SQL = _score_rows_sql(
    _score_components_sql(
        ranges="""if(read_iops NOT BETWEEN 0 AND 1000000, 1, 0)
            + if(latency_write_p99_ms > 150, 1, 0) + if(thermal_throttling_events < 0, 1, 0)""",
        range_count=3,
        categories=f"""if({sql.CATEGORY_RULES["soc_model"]}, 1, 0)
            + if(storage_tier IN ('256GB', '512GB', '1TB', '2TB'), 0, 1)""",
    )
)


def dq_score_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores per test run to identify runs with unreliable telemetry."""
    scores_df = quality.scores_by(coerce_types(spark, data_dir), ["run_id"])
    detail_columns = ["firmware_version", "test_type"]
    enriched_df = join_run_details(
        scores_df, inputs.runs(spark, data_dir), detail_columns
    )
    return enriched_df.select(
        "run_id", *detail_columns, *scores_df.drop("run_id").columns
    )


DQ_SCORE_BY_RUN_SQL = f"""
    SELECT run_id, firmware_version, test_type, count(*) AS row_count, {_score_components_sql()}
    FROM {sql.TYPED_FEED} LEFT JOIN test_runs USING (run_id)
    GROUP BY run_id, firmware_version, test_type"""


def dq_score_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores per uploaded file, using only the columns in its header."""
    uploads = UploadTable(inputs.read_uploaded_files(spark, data_dir))
    return quality.scores_by_upload(uploads.readings(with_layout=True))


_CATEGORY_VIOLATIONS_IN_HEADER = " + ".join(
    f"if('{name}' IN header AND {predicate}, 1, 0)"
    for name, predicate in sql.CATEGORY_RULES.items()
)
DQ_SCORE_BY_FILE_SQL = f"""
    SELECT file_name, count(*) AS row_count, len(header)::INT AS column_count,
        len(list_intersect(header, {list(sql.RANGE_RULES)}))::INT AS rules_applied,
        100 * sum(20 - ({sql.NULL_CELL_COUNT}) + list_count(extras))
            / (column_count * row_count) AS completeness,
        100 * (1 - sum({sql.RANGE_VIOLATIONS})
            / (greatest(rules_applied, 1) * row_count)) AS validity,
        100 * count(DISTINCT ({sql.ALL_COLUMNS}, extras)) / row_count AS uniqueness,
        100 * (1 - sum({_CATEGORY_VIOLATIONS_IN_HEADER}) / (2 * row_count)) AS consistency,
        (completeness + validity + uniqueness + consistency) / 4 AS overall_dq_score
    FROM {sql.UPLOADED_READINGS}
    GROUP BY file_name, header"""


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the raw feed and return a single long-format report."""
    source_path = inputs.path(data_dir, "telemetry_raw")
    output_path = new_scratch_path(spark, "quality-report")
    return run_quality_report(
        spark, source_path, output_path, as_of=inputs.AS_OF
    ).report


def _unpivot_measures_sql(section_sql: str, subject_expr: str) -> str:
    return f"""
        SELECT subject, measure, value
        FROM (
            SELECT {subject_expr} AS subject,
                COLUMNS(lambda name: name NOT IN ('column_name', 'rule_type'))::DOUBLE
            FROM ({section_sql}))
        UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE subject)))
        WHERE measure NOT IN ('null_count', 'parsed_rows')"""


QUALITY_REPORT_JOB_SQL = " UNION ".join(
    [
        _unpivot_measures_sql(COERCION_REPORT_SQL, "column_name"),
        _unpivot_measures_sql(COLUMN_NULL_PCT_SQL, "column_name"),
        _unpivot_measures_sql(RULE_VIOLATIONS_SQL, "column_name"),
        _unpivot_measures_sql(NULL_SUMMARY_SQL, "'table'"),
        _unpivot_measures_sql(DUPLICATE_COUNTS_SQL, "'table'"),
        _unpivot_measures_sql(TIMESTAMP_CHECKS_SQL, "'table'"),
        _unpivot_measures_sql("SELECT 0 AS missing_cols, 0 AS extra_cols", "'table'"),
        f"SELECT 'table', component, score FROM ({DQ_SCORE_SQL})",
    ]
)
