"""Secret detection and redaction in pure Spark SQL.

Three regex patterns match known secret formats. In addition, every long token is tested for randomness under its
encoding and is flagged as a secret if it passes. Long segments between a token's separators are tested the same way,
which catches keys inside URLs or after a prefix. Thresholds are calibrated on the whole corpus, per encoding and
length, to control the false discovery rate.
"""

import logging
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    encode,
    explode,
    flatten,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from recorte.frames import rename_conflicting_columns
from recorte.llm import randomness
from recorte.llm.expressions import let, find_match_spans

PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "random"]
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ASSIGNED_VALUE_PATTERN = (
    rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_LENGTH}}}"""
)
ACCESS_KEY_PREFIX = "AKIA"
ACCESS_KEY_PATTERN = ACCESS_KEY_PREFIX + "[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"
# List characters explicitly: Java's regex engine checks them with one table lookup, but tests ranges sequentially.
LONG_TOKEN_PATTERN = f"[{ascii_letters}{digits}+/_-]{{16,}}"
LONG_SEGMENT_PATTERN = f"[{ascii_letters}{digits}]{{16,}}"
# Shorter tokens get separate strata. Those that match `WORD_LIKE_PATTERN` are indistinguishable from words.
SHORT_TOKEN_LENGTH = 20
WORD_LIKE_PATTERN = r"\A([A-Za-z][a-z]+|[A-Z]+)\z"
# Warn above this value, since a p-value threshold is also the false negative rate for random keys.
REPORTED_THRESHOLD = 0.1

log = logging.getLogger(__name__)


def _stratum(token: Column, encoding: Column) -> Column:
    """Return a token's stratum: its encoding and length bucket (one for short tokens, then powers of two)."""
    length = octet_length(token)
    length_bound = when(length < SHORT_TOKEN_LENGTH, SHORT_TOKEN_LENGTH).otherwise(
        F.pow(2, F.length(F.bin(length))).cast("long")
    )
    return concat(encoding, lit(" under "), length_bound)


def _score_token(token: Column) -> Column:
    """Return a token's `stratum` and `p_value`, or null if it has no encoding or is short and word-like."""

    def score_with_encoding(encoding: Column) -> Column:
        p_value = randomness.p_value(token, encoding)
        result = struct(
            _stratum(token, encoding).alias("stratum"), p_value.alias("p_value")
        )
        return when(encoding.isNotNull(), result)

    is_testable = (octet_length(token) >= SHORT_TOKEN_LENGTH) | ~token.rlike(
        WORD_LIKE_PATTERN
    )
    return let(
        when(is_testable, randomness.detect_encoding(token)), score_with_encoding
    )


def _compute_corpus_thresholds(
    texts: DataFrame, false_discovery_rate: float, dismissal_rate: float
) -> Column:
    """Build a map from stratum to threshold, with at most 13 x 28 entries. Tokens are deduplicated first."""
    full_tokens = texts.select(
        explode(regexp_extract_all("text", lit(LONG_TOKEN_PATTERN), 0)).alias("whole")
    )
    token_and_segments = array_union(
        array("whole"), regexp_extract_all("whole", lit(LONG_SEGMENT_PATTERN), 0)
    )
    tokens = full_tokens.select(explode(token_and_segments).alias("token")).distinct()
    scored_tokens = tokens.select(
        inline(array_compact(array(_score_token(col("token")))))
    )
    thresholds = randomness.compute_thresholds(
        scored_tokens, false_discovery_rate, dismissal_rate
    ).collect()
    for stratum, threshold in thresholds:
        if threshold > REPORTED_THRESHOLD:
            log.warning(
                "Look-alikes crowd the stratum %s, so %.0f%% of its keys are missed.",
                stratum,
                100 * threshold,
            )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<string, double>"
    )


def _find_secret_spans(text: Column, thresholds: Column) -> Column:
    def tag_spans(kind: str, matches: Column) -> Column:
        rank = lit(KINDS.index(kind))
        return transform(
            matches,
            lambda span: struct(
                span.start.alias("start"), rank.alias("rank"), span.end.alias("end")
            ),
        )

    def has_min_value_length(span: Column) -> Column:
        return (
            F.length(regexp_extract(span.match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_unmatched_random_token(span: Column) -> Column:
        is_random = let(
            _score_token(span.match),
            lambda score: score.p_value >= try_element_at(thresholds, score.stratum),
        )
        return (
            ~span.match.rlike(rf"\A({ACCESS_KEY_PATTERN}|{HEX_KEY_PATTERN})\z")
            & is_random
        )

    def find_random_spans(token: Column) -> Column:
        def to_absolute_offsets(segment: Column) -> Column:
            return segment.withField("start", token.start + segment.start).withField(
                "end", token.start + segment.end
            )

        def drop_nested_spans(random_spans: Column) -> Column:
            return when(get(random_spans, 0) == token, array(token)).otherwise(
                random_spans
            )

        segments = find_match_spans(
            when(token.match.rlike("[+/_-]"), token.match), LONG_SEGMENT_PATTERN
        )
        return let(
            F.filter(
                concat(array(token), transform(segments, to_absolute_offsets)),
                is_unmatched_random_token,
            ),
            drop_nested_spans,
        )

    # Guard each pattern with a much cheaper prefilter for a substring that every one of its spans must contain.
    def find_all_spans(tokens: Column) -> Column:
        assignments = find_match_spans(
            when(text.rlike(ASSIGNED_VALUE_PATTERN), text), ASSIGNMENT_PATTERN
        )
        return concat(
            tag_spans("assign", F.filter(assignments, has_min_value_length)),
            tag_spans(
                "access",
                find_match_spans(
                    when(text.contains(ACCESS_KEY_PREFIX), text), ACCESS_KEY_PATTERN
                ),
            ),
            tag_spans(
                "hex", find_match_spans(when(size(tokens) > 0, text), HEX_KEY_PATTERN)
            ),
            tag_spans("random", flatten(transform(tokens, find_random_spans))),
        )

    return transform(
        sort_array(let(find_match_spans(text, LONG_TOKEN_PATTERN), find_all_spans)),
        lambda span: struct(
            lit(KINDS)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _build_secrets_column(
    docs: DataFrame, false_discovery_rate: float, dismissal_rate: float
) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    return _find_secret_spans(
        text,
        _compute_corpus_thresholds(
            docs.select(text.alias("text")), false_discovery_rate, dismissal_rate
        ),
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, dismissal_rate: float = 0.01
) -> DataFrame:
    """Add a `secrets` column with the spans in each `text`: `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, then by `KINDS` order. Spans of the same kind never overlap; those of different kinds
    may. Both rates are passed to `randomness.compute_thresholds` and affect only the `random` kind. A warning is logged
    if meeting them misses more than 10% of a stratum's keys.

    Null and empty texts have no spans, a very long text is scanned in full by one task, and empty input gives empty
    output. Every row is scanned the same way, regardless of its id or any duplicates. An existing `secrets` column is
    renamed with the suffix `_origem`.
    """
    return rename_conflicting_columns(docs, ["secrets"]).withColumn(
        "secrets", _build_secrets_column(docs, false_discovery_rate, dismissal_rate)
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each run of overlapping or adjacent `spans` in `text` with `placeholder`."""

    def replace_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, a gap exists exactly where an end precedes the next start.
        gap_starts = concat(array(lit(0)), sort_array(spans.end))
        gap_ends = concat(sort_array(spans.start), array(F.length(text)))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, index: (gap.start < gap.end)
            | (index == 0)
            | (index == size(spans)),
        )

        # Use UTF-32, since slicing UTF-8 by code point rescans from the start each time. Prepend a byte order mark
        # (BOM) because decoding strips one leading BOM.
        def slice_gap(encoded: Column, gap: Column) -> Column:
            gap_bytes = substring(encoded, 4 * gap.start + 1, 4 * (gap.end - gap.start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

        utf32_text = encode(make_valid_utf8(text), "UTF-32")
        fragments = let(
            utf32_text,
            lambda encoded: transform(
                retained_gaps, lambda gap: slice_gap(encoded, gap)
            ),
        )
        return when(size(spans) > 0, array_join(fragments, placeholder)).otherwise(text)

    return let(spans, replace_spans)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = 0.05,
    dismissal_rate: float = 0.01,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `placeholder`, preserving all rows and columns.

    Texts without secrets, including null and empty ones, are unchanged. Empty input gives empty output.
    """
    secrets = _build_secrets_column(docs, false_discovery_rate, dismissal_rate)
    return docs.withColumn(
        "text", redact_spans(col("text").cast("string"), secrets, placeholder)
    )
