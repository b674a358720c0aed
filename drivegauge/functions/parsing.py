"""Strict parsers for numbers, timestamps and CSV fields. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in CSV files, matching the pandas default NA values.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validate with a regex first: a plain cast also accepts "12f", "0x1p3" and the timestamp "2024".
# Possessive quantifiers keep matching linear on long malformed input.
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DATETIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+"
)
_ZONED_TIME = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d:[0-5]\d)\z"
_UNZONED_TIME = _DATETIME_PATTERN + r"\z"

_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, exponent and surrounding spaces as a double.

    Values that overflow a double become infinite.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with up to microsecond precision. The zone defaults to UTC."""
    zoned_text = F.when(text.rlike(_ZONED_TIME), text).when(
        text.rlike(_UNZONED_TIME), F.concat(text, F.lit("Z"))
    )
    return zoned_text.try_cast("timestamp_ltz")


def null_if_token(text: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
