"""Bitwise expressions on 64-bit integers. Position 0 is the least significant bit."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_get, call_function, lit


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def bit_range_mask(start: Column, stop: Column) -> Column:
    """Return a mask with the bits from `start` (inclusive) to `stop` (exclusive) set. `stop` must be at most 62."""
    return bit_mask(stop) - bit_mask(start)


def has_bit(value: Column | str, position: Column | str) -> Column:
    """Check whether the bit at `position` is set in `value`."""
    return bit_get(value, position) == 1
