"""Secret scanning that links related credential parts using only DataFrame functions.

Strong matches are identifiable by format alone and are always reported. Weak candidates, such as a
short password, username or host, are reported only if a complementary part appears nearby in the
same paragraph: a secret requires an identifier or endpoint, and vice versa. Only the offsets of the
parts are shuffled, once per distinct text.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivegauge.llm.frames import let, sanitize_text, unique_column_name
from drivegauge.operators.joins import lookup_join
from drivegauge.schema import column
from drivegauge.sources.scratch import materialize, temporary


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one type of credential part. Matches are leftmost and non-overlapping.

    Attributes:
        name: Label for matched spans.
        role: Role of the match within a credential.
        pattern: Java regular expression. The span covers the entire match.
        strong_if: Matches that also contain this pattern are reported without a complementary part.
        weak_name: Label for weak spans, if different from ``name``.
        cue: Cheap prefilter pattern present in every text with a match. Other texts are skipped.
    """

    name: str
    role: Literal["secret", "identifier", "endpoint", "scope"]
    pattern: str
    strong_if: str | None = None
    weak_name: str | None = None
    cue: str | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_TOKEN = "[A-Za-z0-9+/_-]"
_MATCH_ALL = "^"

# Spans with the same start offset are reported in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        strong_if=rf"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{12}}",
        weak_name="short",
        cue="[:=]",
    ),
    CredentialPattern(
        "access", "identifier", "AKIA[A-Z0-9]{14,}", strong_if=_MATCH_ALL
    ),
    CredentialPattern("hex", "secret", "[0-9a-f]{16,}", strong_if=_MATCH_ALL),
    CredentialPattern(
        "opaque",
        "secret",
        rf"(?<!{_TOKEN})(?={_TOKEN}{{20}})(?<![\w.]\.)"
        rf"(?={_TOKEN}*?\d)(?={_TOKEN}*?[A-Z])(?={_TOKEN}*?[a-z]){_TOKEN}+={{0,2}}",
        cue="[0-9]",
    ),
    CredentialPattern("userinfo", "secret", r"://[^\s/:@]+:[^\s/@]+@"),
    CredentialPattern(
        "login",
        "identifier",
        rf"(?i:(?<![a-z])(?:user(?:_?name)?|login|(?:client|app|account|key)_?id)){_ASSIGNMENT}"
        r"[\w.@+-]+|\bASIA[A-Z0-9]{16}\b",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"""\b[a-z][a-z0-9+]{1,20}://[^\s/"'<>]+"""
        rf"|(?i:(?<![a-z])(?:host(?:name)?|server|endpoint)){_ASSIGNMENT}[\w.:/-]+"
        r"|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b",
    ),
    CredentialPattern("paragraph", "scope", r"\n[\x20\t\r]*\n"),
)

_SPAN_BYTES = 96


def find_secrets(
    docs: DataFrame, max_distance: int = 200, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected secrets and linked parts, sorted by start and then kind.

    Each span has ``start`` and ``end`` in code points, ``byte_start`` and ``byte_end`` in UTF-8
    bytes (ends are exclusive), ``kind``, and ``linked``, which is true for weak candidates reported
    because of a complementary part. Linked parts are at most ``max_distance`` code points apart.

    Null, empty and secret-free texts get an empty array. Texts are scanned in full regardless of
    length, and each row's spans depend only on its text.
    """
    text = sanitize_text(text_col)
    digest = F.unhex(F.sha2(text, 256))
    texts_df = docs.select(digest.alias("digest"), text.alias("text"))
    with temporary(_extract_credential_parts(texts_df), "credential-parts") as parts_df:
        findings_df = parts_df.filter("strong").unionByName(
            _find_linked_candidates(parts_df, max_distance)
        )
        spans_df = materialize(_spans_by_text(findings_df), "secrets")

    join_key = unique_column_name(docs, "digest")
    estimated_bytes = spans_df.agg(
        F.sum((F.size("spans") + 1).cast("long") * _SPAN_BYTES)
    ).first()[0]
    joined_df = lookup_join(
        docs.withColumn(join_key, digest).drop("spans"),
        spans_df.withColumnRenamed("digest", join_key),
        [join_key],
        spread_by=join_key,
        table_bytes=estimated_bytes or 0,
    )
    return joined_df.withColumn("spans", F.coalesce("spans", F.array())).drop(join_key)


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    max_distance: int = 200,
    text_col: str = "text",
) -> DataFrame:
    """Run ``find_secrets`` and replace each run of overlapping or adjacent spans with ``marker``.

    Span offsets refer to the original text. Texts without spans are unchanged.
    """
    spans = F.col("spans")

    def extract_unredacted_segments(data: Column) -> Column:
        # With starts and ends sorted independently, each gap runs from an end to the next start.
        ends = F.array_prepend(F.sort_array(spans["byte_end"]), F.lit(0).cast("long"))
        starts = F.array_append(
            F.sort_array(spans["byte_start"]), F.length(data).cast("long")
        )
        gaps = F.filter(
            F.arrays_zip(ends.alias("begin"), starts.alias("end")),
            lambda gap, i: (gap["begin"] < gap["end"])
            | (i == 0)
            | (i == F.size(spans)),
        )
        return F.transform(
            gaps, lambda gap: _decode_byte_range(data, gap["begin"], gap["end"])
        )

    redacted_text = F.array_join(
        let(sanitize_text(text_col).cast("binary"), extract_unredacted_segments), marker
    )
    scanned_df = find_secrets(docs, max_distance, text_col)
    return scanned_df.withColumn(
        text_col, F.when(F.size(spans) > 0, redacted_text).otherwise(column(text_col))
    )


def _decode_byte_range(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )


def _extract_credential_parts(texts_df: DataFrame) -> DataFrame:
    """Return one row per credential part per distinct text, with offsets and paragraph index."""
    text = F.col("text")
    primary_rules = [
        rule for rule in CREDENTIAL_PATTERNS if rule.role == "secret" or rule.strong_if
    ]
    secondary_matches = [
        _match_offsets(text, rule)
        for rule in CREDENTIAL_PATTERNS
        if rule not in primary_rules
    ]
    # Skip the secondary rules if there is no secret or strong match, as nothing would be reported.
    matches = let(
        F.concat(*(_match_offsets(text, rule) for rule in primary_rules)),
        lambda primary: F.when(
            F.size(primary) > 0, F.concat(primary, *secondary_matches)
        ),
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    kind_window = (
        Window.partitionBy("digest", "kind")
        .orderBy("place")
        .rowsBetween(*running_frame)
    )
    text_window = (
        Window.partitionBy("digest")
        .orderBy("start", "kind")
        .rowsBetween(*running_frame)
    )
    end = F.sum("advance").over(kind_window)
    byte_end = F.sum("byte_advance").over(kind_window)
    return (
        texts_df.select("digest", F.posexplode(matches).alias("place", "match"))
        .select("digest", "place", "match.*")
        .distinct()
        .repartition("digest")
        .select(
            "digest",
            "kind",
            "strong",
            (end - F.col("length")).alias("start"),
            end.alias("end"),
            (byte_end - F.col("byte_length")).alias("byte_start"),
            byte_end.alias("byte_end"),
        )
        .withColumn("scope", F.count_if(_has_role("scope")).over(text_window))
        .filter(~_has_role("scope"))
    )


def _match_offsets(text: Column, rule: CredentialPattern) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match."""

    def build_match_struct(gap: Column, match: Column) -> Column:
        return F.struct(
            F.lit(CREDENTIAL_PATTERNS.index(rule)).alias("kind"),
            (match.rlike(rule.strong_if) if rule.strong_if else F.lit(False)).alias(
                "strong"
            ),
            F.length(match).alias("length"),
            F.octet_length(match).alias("byte_length"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.octet_length(gap) + F.octet_length(match)).alias("byte_advance"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(gaps, matches, build_match_struct)
        ).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return let(
        F.when(text.rlike(rule.cue), matches) if rule.cue else matches, zip_with_gaps
    )


def _find_linked_candidates(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Find weak candidates with a nearby complementary part using a binned range join.

    Intervals are joined on the fixed-width bins they overlap. Each bin holds a bounded number of
    parts, so the join stays linear even for a text consisting entirely of credentials.
    """
    bin_size = max(max_distance, 64)

    def explode_bins(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / bin_size), F.floor(upper / bin_size))
        )

    weak_df = parts_df.filter(~F.col("strong")).select(
        "*",
        explode_bins(max_distance).alias("cell"),
        _has_role("secret").alias("serves_secret"),
    )
    complements_df = parts_df.select(
        "*",
        explode_bins(0).alias("cell"),
        (~_has_role("secret")).alias("serves_secret"),
    )
    join_keys = ("digest", "scope", "cell", "serves_secret")
    join_conditions = [
        *(F.col(f"weak.{key}") == F.col(f"other.{key}") for key in join_keys),
        F.col("other.start") <= F.col("weak.end") + max_distance,
        F.col("weak.start") <= F.col("other.end") + max_distance,
    ]
    linked_df = weak_df.alias("weak").join(
        complements_df.alias("other"), join_conditions, "left_semi"
    )
    return linked_df.select(*parts_df.columns).distinct()


def _spans_by_text(findings_df: DataFrame) -> DataFrame:
    strong_names = F.lit([rule.name for rule in CREDENTIAL_PATTERNS])
    weak_names = F.lit([rule.weak_name or rule.name for rule in CREDENTIAL_PATTERNS])

    def label_span(span: Column) -> Column:
        names = F.when(span["linked"], weak_names).otherwise(strong_names)
        return span.withField("kind", names[span["kind"]])

    is_linked = (~F.col("strong")).alias("linked")
    spans = F.collect_list(
        F.struct("start", "kind", "end", "byte_start", "byte_end", is_linked)
    )
    return findings_df.groupBy("digest").agg(
        F.transform(F.sort_array(spans), label_span).alias("spans")
    )


def _has_role(role: str) -> Column:
    return F.col("kind").isin(
        [i for i, rule in enumerate(CREDENTIAL_PATTERNS) if rule.role == role]
    )
