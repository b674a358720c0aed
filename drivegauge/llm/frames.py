"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivegauge.functions.draws import uniform
from drivegauge.schema import column

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Deduplicate by ID, keeping the row with the greatest ``order_col``.

    All rows with a null ID are kept. If there are no duplicates, only the IDs are shuffled.
    """
    key = column(id_col)
    non_null_df = df.filter(key.isNotNull())
    if (
        non_null_df.groupBy(key.alias("id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    max_row = F.max_by(F.struct(*map(column, df.columns)), F.struct(column(order_col)))
    deduplicated_df = (
        non_null_df.groupBy(key.alias("id")).agg(max_row.alias("row")).select("row.*")
    )
    return deduplicated_df.union(df.filter(key.isNull()))


def bounded_sample(df: DataFrame, key: Column, max_rows: int, seed: int) -> DataFrame:
    """Randomly sample up to ``max_rows`` rows. ``key`` and ``seed`` determine the rows and order.

    The input is prefiltered to about twice that many rows to avoid sorting the full table.
    """
    random_value = uniform(F.xxhash64(key), seed, "bounded sample")
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)
