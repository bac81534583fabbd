"""Estimate token counts for a vocabulary in pure Spark SQL, so that a data mixture can be weighted before encoding.

Tokens per word vary by language, so word proportions differ from token proportions. This module counts all pre-tokens
in a corpus, computes the token count of each distinct one once, and derives a tokens-per-byte rate for each group of
documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from recorte.frames import (
    column,
    unique_column_name,
    create_local_df,
    rename_conflicting_columns,
)
from recorte.functions.bits import bit_mask
from recorte.llm.pretokens import SPLIT_PATTERN
from recorte.llm.vocabulary import Vocabulary
from recorte.operators.skew import join_lookup
from recorte.workspace import broadcast_if_small, stage

# A piece's token boundaries are stored as a bitmask in one long, so longer pre-tokens are split into several pieces.
PIECE_BYTES = 60


def with_token_estimate(
    docs: DataFrame, vocabulary: Vocabulary, by: Sequence[str], name: str = "tokens"
) -> DataFrame:
    """Add the column `name`: the byte length of `text` times the tokens-per-byte rate of its `by` group.

    A group's estimates sum to its token count, apart from rounding and the splitting of very long pre-tokens. Null and
    empty texts get 0, and all others at least 1. Null keys form their own group, and duplicate rows are all counted.
    An existing column `name` is renamed with the suffix `_origem`. Empty input returns no rows.
    """
    n_bytes = coalesce(octet_length("text"), lit(0))
    group_key = array(*(column(col_name).cast("string") for col_name in by))
    totals = _compute_group_totals(
        docs.select(group_key.alias("group"), "text"), vocabulary
    )
    group_col, rate_col = (
        unique_column_name(base_name, [*docs.columns, name])
        for base_name in ("group", "rate")
    )
    rates = totals.select(
        col("group").alias(group_col), (col("tokens") / col("bytes")).alias(rate_col)
    )
    estimate = (
        when(n_bytes > 0, greatest(F.round(n_bytes * col(rate_col)), lit(1)))
        .otherwise(0)
        .cast("long")
    )
    joined_df = join_lookup(
        rename_conflicting_columns(docs.withColumn(group_col, group_key), [name]),
        rates,
        [group_col],
        "left",
    )
    return joined_df.withColumn(name, estimate).drop(group_col, rate_col)


def _compute_group_totals(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the total `tokens` and `bytes` for each `group`."""
    pretoken = explode(
        regexp_extract_all("text", lit(f"(?U){SPLIT_PATTERN}"), 0)
    ).alias("pretoken")
    counts = texts.select("group", pretoken).groupBy("group", "pretoken").count()
    data = col("pretoken").cast("binary")
    piece_starts = sequence(lit(1), F.length(data), lit(PIECE_BYTES))
    piece = explode(
        transform(piece_starts, lambda start: substring(data, start, lit(PIECE_BYTES)))
    )
    pieces = stage(counts.select("group", "count", piece.alias("piece")))
    joined_df = join_lookup(
        pieces,
        _count_piece_tokens(pieces.select("piece").distinct(), vocabulary),
        ["piece"],
    )
    count = col("count")
    totals = F.sum(count * col("tokens")).alias("tokens"), F.sum(
        count * F.length("piece")
    ).alias("bytes")
    return joined_df.groupBy("group").agg(*totals)


def _count_piece_tokens(pieces: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the `tokens` of each `piece`, trying its in-vocabulary spans as BPE merges in rank and position order."""
    tokens = vocabulary.tokens.to_pylist()
    ranks = create_local_df(
        pieces.sparkSession,
        "token binary, rank long",
        token=tokens,
        rank=range(len(tokens)),
    )
    length = F.length("piece")
    start = col("start")
    end = col("end")
    spans = (
        pieces.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("end", explode(sequence(least(start + 2, length), length)))
        .join(
            broadcast_if_small(ranks, len(tokens)),
            substring("piece", start + 1, end - start) == col("token"),
        )
        .groupBy("piece")
        .agg(sort_array(collect_list(struct("rank", "start", "end"))).alias("spans"))
    )
    bounds = aggregate("spans", bit_mask(length + 1) - 1, _merged)
    return spans.select("piece", (bit_count(bounds) - 1).alias("tokens"))


def _merged(bounds: Column, span: Column) -> Column:
    """Return the boundary bitmask after merging `span` into one token, provided it covers exactly two tokens."""
    start_bit = bit_mask(span["start"])
    end_bit = bit_mask(span["end"])
    inner_bits = bounds.bitwiseAND(end_bit - 2 * start_bit)
    is_pair = (bounds.bitwiseAND(start_bit + end_bit) == start_bit + end_bit) & (
        bit_count(inner_bits) == 1
    )
    return when(is_pair, bounds - inner_bits).otherwise(bounds)
