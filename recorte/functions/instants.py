"""Expressions on timestamps that give the same in every session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    format_string,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
UTC_SUFFIX = "+00:00"


def to_utc_ntz(instant: Column) -> Column:
    """What a clock in UTC shows at an instant, as a time without a zone."""
    return expr(EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)


def from_utc_ntz(clock: Column) -> Column:
    """The instant at which a clock in UTC shows this time."""
    return timestamp_seconds((clock - expr(EPOCH)).cast("decimal(20, 6)"))


def format_utc_iso(instant: Column) -> Column:
    """An instant as ISO 8601 spells it, such as `2024-03-01T12:30:00.25+00:00`."""
    return concat(
        translate(to_utc_ntz(instant).cast("string"), " ", "T"), lit(UTC_SUFFIX)
    )


def from_nanoseconds(count: Column, is_zoned: bool, is_finer: bool) -> Column:
    """Nanoseconds since 1970 as a timestamp. That ends at microseconds, so if any `is_finer` they all become text."""
    unit = 10**9 if is_finer else 1000
    rest = pmod(count, lit(unit))
    whole = call_function("div", count, lit(unit)) - (count % unit < 0).cast("long")
    if not is_finer:
        return (
            timestamp_micros(whole) if is_zoned else to_utc_ntz(timestamp_micros(whole))
        )
    second = substring_index(format_utc_iso(timestamp_seconds(whole)), "+", 1)
    return concat(second, format_string(f".%09d{UTC_SUFFIX if is_zoned else ''}", rest))
