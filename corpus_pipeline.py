"""Pipeline that turns raw documents into a mixed, tokenized training set.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns. Nulls, empty and very long texts, ties and
duplicate rows are handled by each stage's underlying operator; empty input produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.llm import inputs, sentence_piece
from drivegauge.llm.credentials import redact_secrets
from drivegauge.llm.jaccard import drop_near_duplicates
from drivegauge.llm.mixing import with_sampling_keys
from drivegauge.llm.quality import evaluate_quality
from drivegauge.sources.scratch import materialize, temporary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    evaluated_df = evaluate_quality(
        docs.select(*DOCUMENT_COLUMNS), inputs.train_line_model(spark, sf_dir)
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest ID. Null IDs are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for modified texts. No rows are dropped."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights. Each row appears 0 to 2 times."""
    keyed_df = with_sampling_keys(docs.select(*DOCUMENT_COLUMNS))
    with temporary(keyed_df.select("source", "size", "ticket"), "sizes") as sizes_df:
        plan = inputs.build_mix_plan(sizes_df)
    return plan.sample(keyed_df, inputs.MIX_BUDGET).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by decoding. Null text yields no tokens."""
    model_path = inputs.tokenizer_path(inputs.PIECE_MODEL)
    return sentence_piece.encode(docs.select(*DOCUMENT_COLUMNS), model_path).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
    ("sentence_piece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    docs = inputs.table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            docs = stack.enter_context(temporary(stage(spark, docs, sf_dir), name))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
