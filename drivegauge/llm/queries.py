"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

A ``<QUERY>_SQL`` constant is the reference DuckDB SQL that the tests compare that query against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivegauge.llm import inputs, sentence_piece, warc
from drivegauge.llm.credentials import find_secrets
from drivegauge.llm.html_text import extract_main_text, fit_block_classifier
from drivegauge.llm.jaccard import JaccardJoin
from drivegauge.llm.mixing import with_sampling_keys
from drivegauge.llm.neighbours import nearest_neighbours
from drivegauge.llm.quality import evaluate_quality
from drivegauge.llm.sharding import assign_shards
from drivegauge.llm.token_counts import count_tokens
from drivegauge.sources.scratch import materialize, materialize_result, new_scratch_path

CONTEXT_TOKENS = 2048
SHARDS = 40
NEIGHBOURS = 20
QUERY_ID_STRIDE = 20


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    index_df = warc.write_archives(
        inputs.table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    records_df = warc.read_records(index_df).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    metadata_df = materialize(records_df.select(columns), "records")
    return warc.resolve_revisits(metadata_df, columns=["payload_bytes"])


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    docs = inputs.table(spark, data_dir, "documents")
    return evaluate_quality(docs, inputs.train_line_model(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unlinked secrets, plus all spans as a string."""
    secrets_df = find_secrets(inputs.table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: ~span["linked"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return secrets_df.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the standard mix."""
    keyed_df = with_sampling_keys(inputs.table(spark, data_dir, "documents"))
    sizes_df = materialize(
        keyed_df.select("doc_id", "source", "size", "ticket"), "sizes"
    )
    mixed_df = inputs.build_mix_plan(sizes_df).annotate(sizes_df, inputs.MIX_BUDGET)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 2,048-token context."""
    tokenizer_path = inputs.tokenizer_path(inputs.WORD_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(inputs.table(spark, data_dir, "documents"), tokenizer_path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with library parity and round-trip checks."""
    model_path = inputs.tokenizer_path(inputs.PIECE_MODEL, tokenizer_dir)
    encoded_df = sentence_piece.encode(
        inputs.table(spark, data_dir, "documents"), model_path
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = inputs.table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_classifier(pages))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards of nearly equal byte size.

    ``grown_shard`` is null because byte-balanced assignments are not stable when a shard is added.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = inputs.table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest vectors by inner product for each vector with an id divisible by 20."""
    vectors = inputs.table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    docs = inputs.table(spark, data_dir, "documents")
    components_df = materialize_result(
        lambda: JaccardJoin(docs).components(), "components"
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM split, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts(start)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
