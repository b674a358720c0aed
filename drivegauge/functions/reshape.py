"""Helpers for building array literals and unpivoting wide aggregates into rows."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def explode_rows(
    names: Sequence[str], rows: Iterable[Sequence[Column | str]]
) -> Column:
    """Build a generator expression that emits one row per ``rows`` entry, with columns ``names``.

    Values are expressions over the input row or plain strings, which are treated as literals.
    """
    structs = [
        F.named_struct(
            *(F.lit(part) for field in zip(names, row, strict=True) for part in field)
        )
        for row in rows
    ]
    if not structs:
        array_type = ArrayType(
            StructType([StructField(name, StringType()) for name in names])
        )
        return F.inline(F.array().cast(array_type))
    return F.inline(F.array(*structs))
