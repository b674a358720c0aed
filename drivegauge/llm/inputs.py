"""Corpus table readers and settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from drivegauge.llm.crf import ChainCrf
from drivegauge.llm.mixing import MixPlan, cyclic_weights, plan_mix
from drivegauge.llm.quality import PRIOR_MODEL, fit_line_model
from drivegauge.queries.inputs import path
from drivegauge.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Weights are assigned to sources round-robin. The total budget is 150% of the corpus word count,
# with at most two epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables from ``data_dir``.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id`` and ``quality`` (0 or 1) for a subset of the documents
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``embeddings``: ``vec_id``, ``embedding``
    """
    return spark.read.parquet(path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path, defaulting to the local directory set in TOKENIZER_DIR."""
    if tokenizer_dir is not None:
        return files.join(tokenizer_dir, name)
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def train_line_model(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line model on labelled documents. Return ``PRIOR_MODEL`` if a table is missing."""
    if not all(
        files.exists(spark, path(data_dir, name)) for name in ("documents", "labels")
    ):
        return PRIOR_MODEL
    return fit_line_model(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def build_mix_plan(df: DataFrame) -> MixPlan:
    """Build the default mix plan from a materialized table of ``source``, ``size``, ``ticket``."""
    return plan_mix(df, cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_EPOCHS)
