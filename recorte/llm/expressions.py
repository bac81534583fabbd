"""Helpers for building column expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is reused or referenced inside a lambda."""
    return transform(array(value), body)[0]


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum `func` over the elements of an array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array. Stride doubling takes O(n log n), versus O(n^2) for appending."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), ceil(log2(size(initial)))), initial, add_shifted
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as structs of `start`, exclusive `end` and `match`.

    Spark returns the matched text but not its position, so offsets are computed from the cumulative lengths of the
    matches and the gaps between them. A null text has no matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
