"""Readers for CSV uploads whose headers differ from file to file.

Spark's CSV reader applies one header to all files by position and does not track line numbers.
These readers map columns by name using each file's own header, and record the source file and line
number of every row. Each record is a single line; the first non-empty line is the header.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivegauge.functions.parsing import parse_csv_fields, null_if_token
from drivegauge.functions.reshape import explode_rows, literal_array
from drivegauge.operators.joins import lookup_join
from drivegauge.schema import TELEMETRY_COLUMNS, TYPED_SCHEMA
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import (
    from_csv_text,
    require_path,
    create_local_dataframe,
)

# UploadTable repartitions the lines of files above this size to parse them in parallel.
LARGE_FILE_BYTES = 1 << 20


class Uploads(ABC):
    """Base class for a set of uploaded files. See ``UploadTable`` and ``UploadFolder``."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return each file's ``file_name`` and ``header`` (an array of column names)."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return ``file_name``, ``layout``, 1-based ``line_no`` and ``line`` for each data line."""

    def header_mismatches(self) -> DataFrame:
        """Return the missing and extra columns of each file."""
        expected = literal_array(TELEMETRY_COLUMNS, "string")
        differences = [
            ("missing", F.array_except(expected, "header")),
            ("extra", F.array_except("header", expected)),
        ]
        return (
            self.headers()
            .select("file_name", explode_rows(["status", "names"], differences))
            .select("file_name", F.explode("names").alias("column_name"), "status")
        )

    def readings(self, with_layout: bool = False) -> DataFrame:
        """Return ``file_name``, ``line_no`` and typed telemetry columns, skipping overlong lines.

        Missing columns, missing trailing fields and null tokens become null. ``with_layout``
        adds the file's ``absent_columns`` and the line's ``extra_values``.
        """
        layout_cols = [F.col("layout.absent").alias("absent_columns"), "extra_values"]
        raw_df = (
            self._records()
            .filter(~F.col("overlong"))
            .select(
                "file_name",
                "line_no",
                *TELEMETRY_COLUMNS,
                *(layout_cols if with_layout else [])
            )
        )
        return from_csv_text(raw_df, TELEMETRY_COLUMNS, TYPED_SCHEMA)

    def overlong_lines(self) -> DataFrame:
        """Return lines with more fields than their header, which cannot be mapped to columns."""
        comma_count = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit(","))
        )
        width = F.col("layout.width")
        # The comma count is a cheap pre-filter that rules out most lines without parsing them.
        is_overlong = (comma_count >= width) & (F.size(_parse_line_fields()) > width)
        return self.lines().filter(is_overlong).select("file_name", "line_no", "line")

    def _records(self) -> DataFrame:
        # Wrap the fields in a one-element array so each line is parsed once, not once per column.
        return self.lines().select(
            "*", F.inline(F.transform(F.array(_parse_line_fields()), _build_record))
        )


class UploadTable(Uploads):
    """Uploads stored as ``file_name`` and ``content`` rows in a batch or streaming DataFrame."""

    def __init__(self, files_df: DataFrame):
        self._contents = files_df

    def headers(self) -> DataFrame:
        return _with_header(self._contents).select("file_name", "header")

    def lines(self) -> DataFrame:
        # Repartition only the lines of large files; small files are parsed without a shuffle.
        is_large = F.octet_length("content") > LARGE_FILE_BYTES
        num_partitions = int(
            self._contents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        small_df = _explode_data_lines(self._contents.filter(~is_large))
        large_df = _explode_data_lines(self._contents.filter(is_large))
        return small_df.union(
            large_df.repartition(num_partitions, "file_name", "line_no")
        )


class UploadFolder(Uploads):
    """Uploads stored in a folder. Large files are read in parallel splits, never loaded whole."""

    def __init__(self, spark: SparkSession, folder: str):
        require_path(spark, folder)
        self._source = spark.read.text(str(folder), lineSep="\n")
        # ``at`` is consecutive within a split. Materialize to keep ``split`` and ``at`` stable.
        numbered_df = self._source.select(
            _extract_file_name("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
        self._text = materialize(numbered_df, "upload-lines")
        self._splits = materialize(_compute_split_metadata(self._text), "upload-splits")

    def headers(self) -> DataFrame:
        # Empty files have no splits, so they only appear in the file listing.
        paths = [(path,) for path in self._source.inputFiles()]
        paths_df = create_local_dataframe(
            self._source.sparkSession, paths, "path string"
        )
        return (
            paths_df.select(_extract_file_name("path"))
            .join(self._splits.filter(F.col("split") == 0), "file_name", "left")
            .select("file_name", F.coalesce("header", F.array()).alias("header"))
        )

    def lines(self) -> DataFrame:
        line_no = F.col("at") + F.col("shift")
        return (
            lookup_join(
                self._text,
                self._splits.drop("header"),
                ["file_name", "split"],
                spread_by="at",
            )
            .filter((line_no > F.col("header_line_no")) & (F.col("line") != ""))
            .select("file_name", "layout", line_no.alias("line_no"), "line")
        )


def _parse_line_fields() -> Column:
    return parse_csv_fields(F.col("line"))


def _build_record(fields: Column) -> Column:
    """Map a line's fields to a struct of named columns using its file's header layout."""
    telemetry_cols = [
        F.get(fields, F.get("layout.places", index)).alias(name)
        for index, name in enumerate(TELEMETRY_COLUMNS)
    ]
    extras = F.transform(
        "layout.extra_places", lambda pos: null_if_token(F.get(fields, pos))
    )
    is_overlong = F.size(fields) > F.col("layout.width")
    return F.struct(
        *telemetry_cols, extras.alias("extra_values"), is_overlong.alias("overlong")
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, ``skipped`` (leading empty line count) and ``body`` (the remaining text)."""
    line_feed = F.lit("\n")
    return (
        files_df.withColumn("text", F.replace("content", F.lit("\r\n"), line_feed))
        .withColumn("body", F.ltrim("text", line_feed))
        .withColumn("skipped", F.octet_length("text") - F.octet_length("body"))
        .withColumn("header", _parse_header(F.substring_index("body", "\n", 1)))
    )


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    line_no = (F.col("skipped") + F.col("at") + 1).cast("long")
    return (
        _with_header(files_df)
        .select("file_name", "body", "skipped", _build_header_layout().alias("layout"))
        .select("*", F.posexplode(F.split("body", "\n")).alias("at", "line"))
        .filter((F.col("at") > 0) & (F.col("line") != ""))
        .select("file_name", "layout", line_no.alias("line_no"), "line")
    )


def _extract_file_name(uri_col: str) -> Column:
    encoded_name = F.substring_index(uri_col, "/", -1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _parse_header(header_line: Column) -> Column:
    return F.when(header_line != "", parse_csv_fields(header_line)).otherwise(F.array())


def _build_header_layout() -> Column:
    """Build the column mapping for ``header``. Positions are 0-based; missing columns get -1."""
    header = F.col("header")
    expected = literal_array(TELEMETRY_COLUMNS, "string")
    positions = F.transform(
        expected, lambda name: F.array_position(header, name).cast("int") - 1
    )
    return F.struct(
        F.size(header).alias("width"),
        positions.alias("places"),
        F.array_except(F.transform(header, lambda _, pos: pos), positions).alias(
            "extra_places"
        ),
        F.array_except(expected, header).alias("absent"),
    )


def _compute_split_metadata(text: DataFrame) -> DataFrame:
    """Return each split's file header and ``shift``, the offset from ``at`` to the line number."""
    file_window = Window.partitionBy("file_name").orderBy("split")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    first_nonempty = F.min(F.when(F.col("line") != "", F.struct("at", "line")))
    return (
        text.groupBy("file_name", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("at").alias("start"),
            first_nonempty.alias("first"),
        )
        .withColumn("shift", lines_before + 1 - F.col("start"))
        .withColumns(
            {
                "header_line": F.first("first.line", True).over(full_window),
                "header_line_no": F.min(F.col("first.at") + F.col("shift")).over(
                    full_window
                ),
            }
        )
        .withColumn("header", _parse_header(F.col("header_line")))
        .withColumn("layout", _build_header_layout())
        .select("file_name", "split", "shift", "header_line_no", "header", "layout")
    )
