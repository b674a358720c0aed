"""Read and write whole tables as Parquet or CSV with a header row."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from drivegauge.functions.numeric import finite_or_null
from drivegauge.functions.parsing import (
    parse_csv_fields,
    null_if_token,
    parse_number,
    parse_timestamp,
)
from drivegauge.functions.utc import from_timestamp_ntz
from drivegauge.schema import column
from drivegauge.session import run_concurrently
from drivegauge.sources import files

FileFormat = Literal["parquet", "csv"]

# Session config key. Set it to "true" if quoted values in external CSV files may span lines.
MULTI_LINE_SETTING = "spark.drivegauge.csv.multiLine"
# Exports may contain multiline values, so their files are not splittable. This keeps them small.
CSV_ROWS_PER_FILE = 500_000
_EXPORT_MARKER = "_MULTI_LINE"
_MALFORMED = "_malformed_record"

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Use RFC 4180 quoting for interoperability. By default, Spark escapes with backslashes.
_CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Gzip is widely supported by other tools. Higher compression levels gain little on numeric text.
_COMPACT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
}

# Globs for Spark output: data files, partition directories, checksums and committer files.
_SPARK_ENTRIES = (
    "part-*,*=*,.*.crc,_SUCCESS,_temporary,__magic*,_started_*,_committed_*"
)
_TABLE_ENTRIES = f"{{{_SPARK_ENTRIES},{_EXPORT_MARKER}}}"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or CSV with a header, based on file extension. CSV columns are strings."""
    require_path(spark, path)
    if files.count_matching(spark, path, "*.{csv,csv.gz,csv.bz2}"):
        return read_csv(spark, path)
    return spark.read.parquet(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header row, converting null tokens such as ``N/A`` to null.

    Columns are strings unless ``schema`` declares a type for their name. Each record is one line,
    so files are splittable. With ``multi_line``, quoted values may contain line breaks and each
    file is read by a single task. It defaults to true for this library's own exports and to
    ``MULTI_LINE_SETTING`` otherwise.

    Records with too few fields are padded with nulls. Nothing is dropped silently: an unclosed
    quote, a record with too many fields or a mismatched header fails the query with an error that
    names the file. Use ``sources.uploads`` to read such files leniently.
    """
    require_path(spark, path)
    is_export = files.exists(spark, files.join(path, _EXPORT_MARKER))
    if multi_line is None:
        multi_line = (
            is_export or spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
        )
    # Disable column pruning so that the parser detects records with too many fields.
    options = {**_CSV_DIALECT, "enforceSchema": False, "columnPruning": False}
    if multi_line:
        options |= {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
        options |= (
            {"lineSep": "\n"}
            if is_export
            else _get_validated_line_sep_options(spark, path)
        )
    reader = spark.read.options(**options, columnNameOfCorruptRecord=_MALFORMED)
    header_schema = reader.csv(str(path)).schema
    raw_df = reader.schema(StructType([*header_schema]).add(_MALFORMED, "string")).csv(
        str(path)
    )
    return from_csv_text(
        _require_complete_records(raw_df), header_schema.names, schema or StructType()
    )


def _get_validated_line_sep_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Check external CSV files for unclosed quotes and return their line separator options.

    An unclosed quote would cause the rest of the file to be parsed as a single value.
    """
    lines = spark.read.text(str(path), lineSep="\n")
    quote_counts = lines.groupBy("_metadata.file_path").agg(
        F.sum(_count_quotes("value")).alias("quotes")
    )
    if malformed_file := quote_counts.where(F.col("quotes") % 2 == 1).first():
        raise ValueError(f"Unclosed quote in {malformed_file.file_path}")
    header = lines.first()
    # When it auto-detects the line separator, the parser rewrites carriage returns inside values.
    return {} if header and header.value.endswith("\r") else {"lineSep": "\n"}


def _require_complete_records(df: DataFrame) -> DataFrame:
    """Fail on records the parser truncated. Spark flags any field count mismatch as corrupt."""
    corrupt_record = F.col(_MALFORMED)
    column_names = df.drop(_MALFORMED).columns
    error_reason = F.when(
        _count_quotes(_MALFORMED) % 2 == 1, f"Unclosed quote (see {MULTI_LINE_SETTING})"
    )
    error_reason = error_reason.when(
        F.size(parse_csv_fields(corrupt_record)) > len(column_names), "Too many fields"
    )
    # Spark only allows querying the corrupt record column together with a data column.
    details = (
        error_reason,
        F.col("_metadata.file_path"),
        column(column_names[0]).substr(1, 80),
    )
    error_expr = F.raise_error(
        F.format_string("%s in %s, in the record that begins with %s", *details)
    )
    return df.where(F.when(error_reason.isNull(), True).otherwise(error_expr)).drop(
        _MALFORMED
    )


def _count_quotes(name: str) -> Column:
    return F.octet_length(name) - F.octet_length(F.replace(name, F.lit('"')))


def from_csv_text(
    df: DataFrame, columns: Sequence[str], schema: StructType
) -> DataFrame:
    """Cast CSV string columns to the types in ``schema``, converting null tokens to null."""
    target_types = {
        field.name: field.dataType for field in schema if field.name in columns
    }
    # Null tokens already cast to null for other types, so only string columns need the check.
    string_columns = [
        name for name in columns if target_types.get(name, StringType()) == StringType()
    ]
    return cast_columns(
        df.withColumns({name: null_if_token(column(name)) for name in string_columns}),
        target_types,
    )


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table or folder at {path}")


def cast_columns(
    df: DataFrame, target_types: Mapping[str, DataType], strict: Collection[str] = ()
) -> DataFrame:
    """Cast the given columns, if present. Unparseable values, NaN and infinities become null.

    In ``strict`` columns, an unparseable value fails the query instead.
    """
    source_types = {
        field.name: field.dataType for field in df.schema if field.name in target_types
    }
    cast_exprs = {}
    for name, source_type in source_types.items():
        if source_type == target_types[name]:
            continue
        source = column(name)
        cast_exprs[name] = _cast_column(source, source_type, target_types[name])
        if name in strict:
            error_expr = F.raise_error(
                F.concat(F.lit(f"Unreadable {name}: "), source.cast("string"))
            )
            cast_exprs[name] = F.coalesce(
                cast_exprs[name], F.when(source.isNotNull(), error_expr)
            )
    # Use a second projection because ``finite_or_null`` would evaluate an inlined cast twice.
    finite_exprs = {
        name: finite_or_null(column(name))
        for name in source_types
        if target_types[name] == DoubleType()
    }
    return df.withColumns(cast_exprs).withColumns(finite_exprs)


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case StringType(), DoubleType():
            return parse_number(value)
        case TimestampNTZType() | DateType(), TimestampType():
            return from_timestamp_ntz(value.cast("timestamp_ntz"))
        case _, TimestampType():
            return parse_timestamp(value.cast("string"))
        case _:
            return value.try_cast(target_type)


def write_table(
    df: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> None:
    """Write a table to a directory, overwriting any existing table.

    With ``compact``, Parquet is compressed with Zstandard and CSV with gzip.
    Raises ``FileExistsError`` if the path contains non-table files or an input of ``df``.
    """
    _check_replaceable(df, path)
    writer = (
        df.write.partitionBy(*partition_by).mode("overwrite").options(**_WRITE_OPTIONS)
    )
    if compact:
        writer = writer.options(**_COMPACT_OPTIONS[file_format])
    if file_format != "csv":
        writer.save(str(path), file_format)
        return
    writer.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        str(path)
    )
    files.write_bytes(df.sparkSession, files.join(path, _EXPORT_MARKER), b"")


def _check_replaceable(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    entry_count = files.count_matching(spark, path, "*")
    if entry_count > files.count_matching(spark, path, _TABLE_ENTRIES):
        raise FileExistsError(f"{path} holds files that are not part of a saved table")
    if entry_count and files.contains_any(spark, path, df.inputFiles()):
        raise FileExistsError(f"{path} is an input of the table that would replace it")


def save_and_reload(df: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write a table as Parquet and read it back."""
    write_table(df, path, compact=compact)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def publish(
    tables: Mapping[str, DataFrame], folder: str, file_format: FileFormat = "parquet"
) -> dict[str, str]:
    """Write tables concurrently, each under its name in ``folder``, and return their paths."""
    paths = {name: files.join(folder, name) for name in tables}
    writes = [
        partial(write_table, df, paths[name], file_format)
        for name, df in tables.items()
    ]
    if tables:
        run_concurrently(next(iter(tables.values())).sparkSession, *writes)
    return paths


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
