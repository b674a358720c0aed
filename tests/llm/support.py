"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "word",
    "  two  Words\n",
    "no break em\u0085next\x1cfile",
    "İSTANBUL ΟΔΟΣ Straße é ́ ﬁ ㎒",
    "日本語のテキスト 😀👩‍👩‍👧 ﻿�\0",
    "it's 12345 don't <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
]

_SYLLABLES = (
    "an ber co dil en fa gor hi is ju ka lo me nor o pa qui ra su té ul vo".split()
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with few duplicates."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_lines: int = 4) -> str:
    """Generate random sentences, one per line."""
    return "\n".join(
        " ".join(generate_words(rng, rng.randint(8, 30))).capitalize() + "."
        for _ in range(num_lines)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents. Ids default to the row index."""
    inputs = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in inputs
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys([*names, "a.b`c"], F.lit("mine")))
