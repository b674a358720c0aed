"""Document quality filters: fixed thresholds on length, repetition and content share.

A conditional random field labels each line as content or boilerplate. Decoding a document's lines
jointly lets a heading or a one-word line take the label of the surrounding lines. Evaluation is a
scan with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.llm.arrays import to_list_array, row_sums, offsets_to_row_indices
from drivegauge.llm.crf import ChainCrf
from drivegauge.llm.frames import bounded_sample, sanitize_text
from drivegauge.llm.lines import Lines
from drivegauge.llm.tasks import Columns, annotate_texts, map_texts
from drivegauge.schema import column

# Feature weights before training, as log odds that a line is content.
_PRIOR_WEIGHTS = {
    "bias": 2.0,
    "brevity": -4.0,
    "ends_sentence": 2.5,
    "symbols": -10.0,
    "exclamations": -5.0,
    "capitals": -6.0,
    "digits": -5.0,
    "stutter": -10.0,
    "repeated": -2.0,
    "duplicate": -1.0,
}
PRIOR_MODEL = ChainCrf(
    np.array([*_PRIOR_WEIGHTS.values()]), np.array([[0, -1.5], [-1.5, 0]])
)

_CHAIN_LINES = 32
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, line_is_content array<boolean>"
)


def evaluate_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, line labels and pass/fail flags to each document.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence.
    - ``line_is_content``: the label of each line that contains a word.
    - ``content_share``: the fraction of words that are in content lines.
    - ``base_failed``: too few words, or too many repeated words.
    - ``kept``: passes the base and content share checks. A value equal to a threshold passes.

    Null and empty texts get zero metrics and are not kept. Texts are never truncated, and each row
    is evaluated independently.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        lines = Lines.of(texts)
        is_content = model.decode(_feature_matrix(lines), lines.bounds)
        totals = {
            name: row_sums(count, lines.bounds) for name, count in lines.counts.items()
        }
        content_words = row_sums(lines.counts["n_words"] * is_content, lines.bounds)
        return {
            **totals,
            "content_share": content_words / np.maximum(totals["n_words"], 1),
            "line_is_content": to_list_array(is_content, lines.bounds),
        }

    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~failed & (F.col("content_share") >= min_content_share)
    metrics_df = annotate_texts(docs, text_col, compute_metrics, _METRICS_SCHEMA)
    return metrics_df.withColumns({"base_failed": failed, "kept": passed})


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    lines_per_doc: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ChainCrf:
    """Train the line classifier on documents that ``labels`` marks as good (1) or bad (0).

    Samples up to ``sample_docs`` documents and up to ``lines_per_doc`` evenly spaced lines from
    each. Lines inherit their document's label. Documents are concatenated in random order so that
    the model also sees transitions between content and boilerplate. Null ids and labels are
    ignored. Returns ``PRIOR_MODEL`` unless the sample contains both classes.
    """
    labels_df = labels.select(
        column(id_col).alias("id"), column(label_col).cast("boolean").alias("good")
    )
    sampled_labels_df = bounded_sample(
        labels_df.dropna(), F.col("id"), sample_docs, seed
    )
    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    examples_df = texts_df.join(F.broadcast(sampled_labels_df), "id").select(
        F.xxhash64("id", F.lit(seed)).alias("order"),
        "good",
        sanitize_text("text").alias("text"),
    )

    def sample_line_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines = Lines.of(batch["text"])
        doc_indices = offsets_to_row_indices(lines.bounds)
        line_positions = np.arange(len(doc_indices)) - lines.bounds[doc_indices]
        stride = np.ceil(np.diff(lines.bounds) / lines_per_doc)[doc_indices]
        sampled_indices = np.flatnonzero(line_positions % stride == 0)
        yield {
            "order": batch["order"].take(doc_indices[sampled_indices]),
            "place": line_positions[sampled_indices],
            "good": batch["good"].take(doc_indices[sampled_indices]),
            "features": _feature_matrix(lines)[sampled_indices].tolist(),
        }

    schema = "order long, place long, good boolean, features array<double>"
    lines_df = map_texts(examples_df, sample_line_features, schema)
    sample = (
        lines_df.orderBy(*lines_df.columns).limit(sample_docs * lines_per_doc).toArrow()
    )
    if len(sample["good"].unique()) < 2:
        return PRIOR_MODEL
    chain_length = min(_CHAIN_LINES, len(sample))
    complete_chains = sample[: len(sample) // chain_length * chain_length]
    features = np.array(complete_chains["features"].to_pylist())
    targets = complete_chains["good"].to_numpy().reshape(-1, chain_length)
    return PRIOR_MODEL.fit(features.reshape(*targets.shape, -1), targets)


def _feature_matrix(lines: Lines) -> np.ndarray:
    return np.column_stack([lines.features[name] for name in _PRIOR_WEIGHTS])
