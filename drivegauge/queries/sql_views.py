"""Shared subqueries and expressions for the DuckDB queries. Timestamps are timezone-naive UTC."""

from drivegauge.functions.parsing import NULL_TOKENS
from drivegauge.schema import METRICS, TELEMETRY_COLUMNS

ALL_COLUMNS = ", ".join(TELEMETRY_COLUMNS)

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio rounded half to even, or null if ``denominator`` is 0."""
    return f"round_even(({numerator}) * 1e{decimals} / nullif({denominator}, 0), 0) / 1e{decimals}"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half to even to two decimal places."""
    return rounded_ratio(f"100 * ({numerator})", denominator, 2)


def nullify_non_finite(source: str) -> str:
    """Build a subquery that replaces NaN and infinite metric values with null."""
    metric_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in METRICS
    )
    return f"(SELECT * REPLACE ({metric_exprs}) FROM {source})"


def typed(source: str) -> str:
    """Build a subquery that parses metrics and timestamps from string columns."""
    metric_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({name}, '{_NUMBER_PATTERN}') "
        f"THEN try_cast(trim({name}) AS DOUBLE) END AS {name}"
        for name in METRICS
    )
    return nullify_non_finite(f"""(
        SELECT * REPLACE ({metric_exprs}, make_timestamp(epoch_us(try_cast(CASE
            WHEN event_ts LIKE '0000%' THEN NULL
            WHEN regexp_full_match(event_ts, '{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}') THEN event_ts
            WHEN regexp_full_match(event_ts, '{_TIMESTAMP_PATTERN}') THEN event_ts || 'Z'
        END AS TIMESTAMPTZ))) AS event_ts)
        FROM {source})""")


def cleaned(source: str, order_by: str = "row_id") -> str:
    """Build a subquery that deduplicates and cleans typed readings."""
    percent_columns = (
        "utilization_pct",
        "cpu_usage_pct",
        "memory_usage_pct",
        "io_wait_pct",
    )
    non_negative_columns = (
        "latency_read_p99_ms",
        "latency_write_p99_ms",
        "read_iops",
        "write_iops",
        "nvme_queue_depth",
        "host_writes_mb",
        "nand_writes_mb",
    )
    category_columns = ("device_name", "storage_tier", "soc_model")
    cleaning_exprs = [
        *(
            f"if({name} < 0, 0, if({name} > 100, 100, {name})) AS {name}"
            for name in percent_columns
        ),
        *(f"if({name} < 0, 0, {name}) AS {name}" for name in non_negative_columns),
        *(
            f"coalesce(nullif({name}, ''), 'unknown') AS {name}"
            for name in category_columns
        ),
    ]
    return f"""(
        SELECT * REPLACE ({", ".join(cleaning_exprs)})
        FROM (
            SELECT * FROM {source}
            QUALIFY row_number() OVER (PARTITION BY device_id, event_ts ORDER BY {order_by}) = 1)
        WHERE event_ts IS NOT NULL AND latency_write_p99_ms IS NOT NULL)"""


def labelled(source: str, latency: int = 80, memory: int = 85) -> str:
    """Build a subquery that adds a root-cause label and confidence score to typed readings."""
    return f"""(
        SELECT *,
            CASE
                WHEN (latency_write_p99_ms > {latency}) IS NOT TRUE THEN 'normal'
                WHEN io_wait_pct > 20 THEN 'disk_bottleneck'
                WHEN cpu_usage_pct > 85 THEN 'cpu_bottleneck'
                WHEN memory_usage_pct > {memory} THEN 'memory_pressure'
                ELSE 'suspicious_unknown'
            END AS root_cause_label,
            (if(latency_write_p99_ms > {latency}, 1, 0) + if(io_wait_pct > 20, 1, 0)
                + if(cpu_usage_pct > 85, 1, 0) + if(memory_usage_pct > {memory}, 1, 0)
            ) / 4 AS confidence_score
        FROM {source})"""


def with_static_features(source: str) -> str:
    """Build a subquery that adds per-row features to typed readings."""
    return f"""(
        SELECT *,
            read_iops + write_iops AS total_iops,
            nand_writes_mb / nullif(host_writes_mb, 0) AS write_amplification,
            (read_throughput_mb_s + write_throughput_mb_s)
                / nullif(total_iops, 0) AS throughput_per_iop,
            nvme_queue_depth * latency_write_p99_ms AS saturation_score,
            read_iops / nullif(total_iops, 0) AS io_mix,
            cpu_usage_pct / nullif(io_wait_pct, 0) AS cpu_to_io_ratio,
            io_wait_pct / nullif(latency_write_p99_ms, 0) AS io_wait_to_latency_ratio
        FROM {source})"""


def with_window_features(
    source: str, window_spec: str = "ORDER BY event_ts NULLS LAST, row_id"
) -> str:
    """Build a subquery that adds rolling statistics, latency trend and flags to static features."""
    return f"""(
        SELECT * EXCLUDE (frame),
            rolling_std_iops / nullif(rolling_mean_iops, 0) AS burstiness,
            list_sum(list_transform(
                frame, lambda y, x: (x - (len(frame) + 1) / 2) * (y - rolling_mean_latency)
            )) / (len(frame) * (len(frame) * len(frame) - 1) / 12) AS latency_trend,
            (latency_trend > 0.5) IS TRUE AS latency_trend_flag,
            (latency_write_p99_ms > 2 * rolling_mean_latency) IS TRUE AS latency_spike,
            (total_iops > 2 * rolling_mean_iops) IS TRUE AS iops_spike
        FROM (
            SELECT *,
                list(latency_write_p99_ms) OVER w AS frame,
                CASE WHEN count(latency_write_p99_ms) OVER w >= 5
                    THEN avg(latency_write_p99_ms) OVER w END AS rolling_mean_latency,
                CASE WHEN count(latency_write_p99_ms) OVER w >= 5
                    THEN stddev_samp(latency_write_p99_ms) OVER w END AS rolling_std_latency,
                CASE WHEN count(total_iops) OVER w >= 5
                    THEN avg(total_iops) OVER w END AS rolling_mean_iops,
                CASE WHEN count(total_iops) OVER w >= 5
                    THEN stddev_samp(total_iops) OVER w END AS rolling_std_iops
            FROM {source}
            WINDOW w AS ({window_spec} ROWS 29 PRECEDING)))"""


def cells(source: str, columns: tuple[str, ...], id_columns: str = "row_id") -> str:
    """Build SQL that unpivots to ``id_columns``, ``column_name`` and ``value``, keeping nulls."""
    return f"""(
        SELECT {id_columns}, unnest({list(columns)}) AS column_name,
            unnest([{", ".join(columns)}]) AS value
        FROM {source})"""


def zscore(column: str) -> str:
    """Build SQL for a column's z-score over the whole relation."""
    return f"""CASE WHEN min({column}) OVER () < max({column}) OVER ()
        THEN ({column} - avg({column}) OVER ()) / stddev_samp({column}) OVER () END"""


TYPED_FEED = typed("telemetry_raw")

READINGS = nullify_non_finite(
    "(SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM telemetry_typed)"
)

STATIC_FEATURES = with_static_features(READINGS)

ALL_FEATURES = with_window_features(STATIC_FEATURES)

LABELLED_READINGS = labelled(READINGS)

NULL_CELL_COUNT = " + ".join(f"if({name} IS NULL, 1, 0)" for name in TELEMETRY_COLUMNS)

# Maps each validated column to a predicate that is true when a typed row violates its rule.
RANGE_RULES = {
    "cpu_usage_pct": "cpu_usage_pct NOT BETWEEN 0 AND 100",
    "memory_usage_pct": "memory_usage_pct NOT BETWEEN 0 AND 100",
    "utilization_pct": "utilization_pct NOT BETWEEN 0 AND 100",
    "io_wait_pct": "io_wait_pct NOT BETWEEN 0 AND 100",
    "latency_read_p99_ms": "latency_read_p99_ms < 0",
    "latency_write_p99_ms": "latency_write_p99_ms < 0",
    "read_iops": "read_iops < 0",
    "write_iops": "write_iops < 0",
    "nvme_queue_depth": "nvme_queue_depth < 0",
}
CATEGORY_RULES = {
    "soc_model": "(soc_model IN ('A15', 'A16', 'A17', 'M1', 'M2')) IS NOT TRUE",
    "storage_tier": "(storage_tier IN ('128GB', '256GB', '512GB', '1TB')) IS NOT TRUE",
}
RANGE_VIOLATIONS = " + ".join(
    f"if({predicate}, 1, 0)" for predicate in RANGE_RULES.values()
)
CATEGORY_VIOLATIONS = " + ".join(
    f"if({predicate}, 1, 0)" for predicate in CATEGORY_RULES.values()
)

UPLOAD_LINES = r"""(
    SELECT file_name, line_no, fields,
        first(fields) OVER w AS header, row_number() OVER w = 1 AS is_header
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM (
            SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM telemetry_files))
        WHERE line <> '')
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no))"""

_UPLOAD_VALUES = ", ".join(
    f"texts[list_position(header, '{name}')] AS {name}" for name in TELEMETRY_COLUMNS
)
UPLOADED_READINGS = typed(f"""(
    SELECT file_name, line_no, header, {_UPLOAD_VALUES},
        list_filter(texts, lambda text, place: header[place] NOT IN {TELEMETRY_COLUMNS}) AS extras
    FROM (
        SELECT *, list_transform(
            list_resize(fields, len(header)), lambda text: if(text IN {NULL_TOKENS}, NULL, text)
        ) AS texts
        FROM {UPLOAD_LINES}
        WHERE NOT is_header AND len(fields) <= len(header)))""")
