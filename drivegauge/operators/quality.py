"""Data quality profiling: compute validation metrics without rejecting any rows."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.numeric import rounded_percent
from drivegauge.functions.reshape import explode_rows
from drivegauge.functions.utc import floor_div
from drivegauge.operators.coercion import coerce
from drivegauge.operators.duplicates import (
    COPY_COUNT,
    distinct_fingerprints,
    distinct_rows,
    count_duplicate_keys,
)
from drivegauge.operators.quality_rules import (
    QualityRules,
    count_true,
    violation_scores,
    quality_scores,
    row_violation_counts,
)
from drivegauge.schema import (
    READING_KEY,
    ROW_ID,
    TELEMETRY_COLUMNS,
    column,
    get_existing_columns,
    require_columns,
)

MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


class QualityReport:
    """Data quality checks for one table, each returned as a small lazy DataFrame.

    Checks run after type coercion, so unparseable values count as null. Checks on missing columns
    are skipped. Each section reads only the columns it needs. ``flat`` returns all sections, so
    pass a materialized ``typed`` DataFrame when using it.

    Args:
        raw: The input DataFrame, with string or typed columns.
        rules: Overrides of the default rules.
        as_of: Cutoff after which timestamps count as future. Defaults to now.
        ignore: Non-telemetry metadata columns to exclude from every check.
        typed: A materialized copy of ``raw`` after ``coerce``, to avoid repeating the coercion.
    """

    def __init__(
        self,
        raw: DataFrame,
        rules: QualityRules | None = None,
        as_of: datetime | None = None,
        ignore: Collection[str] = (ROW_ID,),
        typed: DataFrame | None = None,
    ):
        self.raw = raw
        self.rules = rules or QualityRules()
        as_of = as_of or datetime.now(UTC)
        self.as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
        self.typed = coerce(raw, self.rules.numeric_columns) if typed is None else typed
        self.columns = [name for name in raw.columns if name not in ignore]
        self.metrics = [
            name for name in self.columns if name in self.rules.numeric_columns
        ]
        self.missing_columns = sorted(
            set(self.rules.expected_columns) - set(self.columns)
        )
        self.extra_columns = sorted(
            set(self.columns) - set(self.rules.expected_columns)
        )

    def coercion(self) -> DataFrame:
        """Return null counts per metric before and after coercion, most failed casts first."""
        measures = ["null_before", "null_after", "bad_token_count"]
        rows = [
            (name, *self._coercion_measures(name).values()) for name in self.metrics
        ]
        return (
            _combine_single_rows(self._cell_counts, self._arrival_counts)
            .select(explode_rows(["column_name", *measures], rows))
            .orderBy(F.desc("bad_token_count"), "column_name")
        )

    def nulls(self) -> DataFrame:
        """Return the null count and percentage per column, highest first."""
        rows = [
            (name, _null_count(name), _percent_of_rows(_null_count(name)))
            for name in self.columns
        ]
        return self._cell_counts.select(
            explode_rows(["column_name", "null_count", "null_pct"], rows)
        ).orderBy(F.desc("null_count"), "column_name")

    def null_summary(self) -> DataFrame:
        """Return one row with the null percentages of ``device_id`` and of all cells."""
        return _select_metrics(self._cell_counts, self._null_measures())

    def violations(self) -> DataFrame:
        """Return the violation count per range or category rule, highest first."""
        checks = {"range": self._range_checks, "category": self._category_checks}
        rows = [
            (name, kind, _violation_count(kind, name))
            for kind in checks
            for name in checks[kind]
        ]
        return self._cell_counts.select(
            explode_rows(["column_name", "rule_type", "violations"], rows)
        ).orderBy(F.desc("violations"), "column_name")

    def timestamps(self) -> DataFrame:
        """Return one row with counts of parsed, future and implausibly old timestamps."""
        require_columns(self.typed, ["event_ts"], "there are no times to check")
        parsed_count = F.col("row_count") - _null_count("event_ts")
        totals = {"total_rows": F.col("row_count"), "parsed_rows": parsed_count}
        return _select_metrics(self._cell_counts, totals | self._time_measures())

    def duplicates(self) -> DataFrame:
        """Return one row with counts of exact, key and near (within five seconds) duplicates."""
        counts = _combine_single_rows(self._row_counts({}), self._key_counts)
        return _select_metrics(
            counts, {"total_rows": F.col("row_count")} | _duplicate_metrics()
        )

    def scores(self) -> DataFrame:
        """Return completeness, validity, uniqueness, consistency and their mean, from 0 to 100."""
        counts = self._row_counts(row_violation_counts(self.rules, self.columns))
        return counts.select(
            explode_rows(["component", "score"], self._scores().items())
        )

    def flat(self) -> DataFrame:
        """Return all sections as ``subject`` (column name or ``table``), ``measure`` and ``value``."""
        table_measures = {
            "total_rows": F.col("row_count"),
            "missing_cols": F.lit(len(self.missing_columns)),
            "extra_cols": F.lit(len(self.extra_columns)),
            **self._null_measures(),
            **_duplicate_metrics(),
            **self._time_measures(),
            **self._scores(),
        }
        rows = [("table", measure, value) for measure, value in table_measures.items()]
        rows += [
            (name, "null_pct", _percent_of_rows(_null_count(name)))
            for name in self.columns
        ]
        rows += [
            (name, "violations", _violation_count("range", name))
            for name in self._range_checks
        ]
        rows += [
            (name, "violations", _violation_count("category", name))
            for name in self._category_checks
        ]
        for name in self.metrics:
            rows += [(name, *item) for item in self._coercion_measures(name).items()]
        distinct_count_df = self._row_counts({}).select("distinct_rows")
        counts = _combine_single_rows(
            self._cell_counts, distinct_count_df, self._key_counts, self._arrival_counts
        )
        return counts.select(explode_rows(["subject", "measure", "value"], rows))

    @cached_property
    def _range_checks(self) -> dict[str, Column]:
        return self.rules.range_checks(self.columns)

    @cached_property
    def _category_checks(self) -> dict[str, Column]:
        return self.rules.category_checks(self.columns)

    def _row_counts(self, violations: dict[str, Column]) -> DataFrame:
        """Return one row with ``row_count``, ``distinct_rows`` and the summed ``violations``."""
        return _sum_distinct_violations(
            self.typed, self.columns, [], violations
        ).fillna(0)

    @cached_property
    def _arrival_counts(self) -> DataFrame:
        non_null_counts = [
            F.count(column(name)).alias(f"arrived:{name}") for name in self.metrics
        ]
        return self.raw.agg(F.count("*").alias("arrived"), *non_null_counts)

    @cached_property
    def _key_counts(self) -> DataFrame:
        if len(get_existing_columns(self.typed, READING_KEY)) == len(READING_KEY):
            return count_duplicate_keys(self.typed)
        zero_counts = dict.fromkeys(
            ["key_duplicates", "near_duplicates"], F.lit(0).cast("long")
        )
        return _select_metrics(self.raw.sparkSession.range(1), zero_counts)

    @cached_property
    def _cell_counts(self) -> DataFrame:
        """A single row of the counts that do not require shuffling the input rows."""
        conditions = {"row_count": F.lit(True)}
        conditions |= {f"null:{name}": F.isnull(column(name)) for name in self.columns}
        conditions |= {
            f"range:{name}": check for name, check in self._range_checks.items()
        }
        conditions |= {
            f"category:{name}": check for name, check in self._category_checks.items()
        }
        if "event_ts" in self.columns:
            conditions["future_ts"] = F.col("event_ts") > self.as_of
            conditions["old_ts"] = F.col("event_ts") < MIN_VALID_TIMESTAMP
        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        totals = {
            "null_cells": [_null_count(name) for name in self.columns],
            "range_violations": [
                _violation_count("range", name) for name in self._range_checks
            ],
            "category_violations": [
                _violation_count("category", name) for name in self._category_checks
            ],
        }
        return self.typed.agg(*counts).withColumns(
            {name: sum(parts, F.lit(0)) for name, parts in totals.items()}
        )

    def _coercion_measures(self, name: str) -> dict[str, Column]:
        before = F.col("row_count") - column(f"arrived:{name}")
        after = _null_count(name)
        return {
            "null_before": before,
            "null_after": after,
            "bad_token_count": after - before,
        }

    def _null_measures(self) -> dict[str, Column]:
        measures = {}
        if "device_id" in self.columns:
            measures["device_id_null_pct"] = _percent_of_rows(_null_count("device_id"))
        cell_count = F.col("row_count") * len(self.columns)
        return measures | {
            "row_null_pct_mean": rounded_percent(F.col("null_cells"), cell_count)
        }

    def _time_measures(self) -> dict[str, Column]:
        if "event_ts" not in self.columns:
            return {}
        return {
            "parsed_pct": _percent_of_rows(
                F.col("row_count") - _null_count("event_ts")
            ),
            "future_ts": F.col("future_ts"),
            "old_ts": F.col("old_ts"),
        }

    def _scores(self) -> dict[str, Column]:
        unrounded_scores = quality_scores(len(self.columns), len(self._range_checks))
        return {name: F.bround(score, 2) for name, score in unrounded_scores.items()}


def scores_by(
    typed: DataFrame, by: Sequence[str], rules: QualityRules | None = None
) -> DataFrame:
    """Return ``row_count`` and the five unrounded quality scores of the expected columns per group."""
    rules = rules or QualityRules()
    columns = get_existing_columns(typed, rules.expected_columns)
    scores = quality_scores(len(columns), len(rules.range_checks(columns)))
    counts = _sum_distinct_violations(
        typed, columns, by, row_violation_counts(rules, columns)
    )
    return _select_metrics(counts, scores, *by, "row_count")


def running_scores_by(
    typed: DataFrame, by: Sequence[str], rules: QualityRules | None = None
) -> DataFrame:
    """Return violation counts and their three scores per group.

    Only additive aggregates are used, so ``typed`` may be a streaming DataFrame.
    """
    rules = rules or QualityRules()
    columns = get_existing_columns(typed, rules.expected_columns)
    counts = _sum_violations(
        typed.withColumn(COPY_COUNT, F.lit(1)), by, row_violation_counts(rules, columns)
    )
    scores = violation_scores(len(columns), len(rules.range_checks(columns)))
    return counts.drop("distinct_rows").withColumns(scores)


def scores_by_upload(
    readings: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return quality scores for each uploaded file, based on the columns in its header.

    Expects the output of ``sources.uploads.readings(..., with_layout=True)``. Extra columns count
    towards completeness and uniqueness; missing columns are not penalized.
    """
    rules = rules or QualityRules()
    missing_columns = F.col("absent_columns")
    extra_values = F.col("extra_values")
    range_checks = rules.range_checks(TELEMETRY_COLUMNS)
    # Missing columns read as null: they pass range rules but must be subtracted from other counts.
    violations = row_violation_counts(rules, TELEMETRY_COLUMNS)
    violations["null_cells"] += F.col("null_extras") - F.size(missing_columns)
    violations["category_violations"] -= count_true(
        F.array_contains(missing_columns, name)
        for name in rules.category_checks(TELEMETRY_COLUMNS)
    )
    distinct_df = distinct_rows(
        readings.withColumn(
            "null_extras", F.size(extra_values) - F.size(F.array_compact(extra_values))
        ),
        [
            "file_name",
            "absent_columns",
            "extra_values",
            "null_extras",
            *TELEMETRY_COLUMNS,
        ],
    ).withColumns(
        {
            "column_count": len(TELEMETRY_COLUMNS)
            - F.size(missing_columns)
            + F.size(extra_values),
            "rules_applied": count_true(
                ~F.array_contains(missing_columns, name) for name in range_checks
            ),
        }
    )
    counts = _sum_violations(
        distinct_df, ["file_name", "column_count", "rules_applied"], violations
    )
    scores = quality_scores(F.col("column_count"), F.col("rules_applied"))
    return _select_metrics(
        counts, scores, "file_name", "row_count", "column_count", "rules_applied"
    )


def null_rates_by_bucket(
    typed: DataFrame, bucket_width: int = 10_000, row_key: str = ROW_ID
) -> DataFrame:
    """Return the null rate per column and ``row_key`` bucket, for plotting as a heatmap."""
    columns = [name for name in typed.columns if name != row_key]
    counts = typed.groupBy(
        floor_div(F.col(row_key), bucket_width).alias("row_bucket")
    ).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(column(name))).alias(f"null:{name}") for name in columns),
    )
    null_counts = explode_rows(
        ["column_name", "null_count"], [(name, _null_count(name)) for name in columns]
    )
    return counts.select("row_bucket", "row_count", null_counts).select(
        "row_bucket",
        "column_name",
        "row_count",
        "null_count",
        (F.col("null_count") / F.col("row_count")).alias("null_rate"),
    )


def _sum_distinct_violations(
    typed: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    violations: dict[str, Column],
) -> DataFrame:
    """Deduplicate rows and apply ``_sum_violations``.

    Per-row violations are counted first to keep the shuffled rows narrow.
    """
    distinct_df = distinct_fingerprints(
        typed, columns, {name: column(name) for name in by} | violations
    )
    return _sum_violations(distinct_df, by, {name: F.col(name) for name in violations})


def _sum_violations(
    df: DataFrame, by: Sequence[str], violations: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum(COPY_COUNT).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        *(
            F.sum(F.col(COPY_COUNT) * count).alias(name)
            for name, count in violations.items()
        ),
    )


def _null_count(name: str) -> Column:
    return column(f"null:{name}")


def _violation_count(kind: str, name: str) -> Column:
    return column(f"{kind}:{name}")


def _percent_of_rows(count: Column) -> Column:
    return rounded_percent(count, F.col("row_count"))


def _duplicate_metrics() -> dict[str, Column]:
    return {
        "exact_duplicates": F.col("row_count") - F.col("distinct_rows"),
        "key_duplicates": F.col("key_duplicates"),
        "near_duplicates": F.col("near_duplicates"),
    }


def _select_metrics(
    df: DataFrame, measures: dict[str, Column], *leading_columns: str
) -> DataFrame:
    return df.select(
        *leading_columns, *(value.alias(name) for name, value in measures.items())
    )


def _combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    aliases = [f"part{i}" for i in range(len(dfs))]
    struct_dfs = [
        df.select(F.struct("*").alias(alias)) for df, alias in zip(dfs, aliases)
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)
        .agg(*(F.first(alias, ignorenulls=True).alias(alias) for alias in aliases))
        .select(*(f"{alias}.*" for alias in aliases))
    )
