"""Column expressions for nullable byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    count,
    format_string,
    lit,
    nullif,
    pmod,
    when,
)

UNKNOWN_SIZE_LABEL = "indisponível"


def sum_if_all_known(size: Column | str) -> Column:
    """Sum the sizes in a group, returning null if any is null, since a partial sum would understate the cost."""
    return when(count(size) == count("*"), coalesce(F.sum(size), lit(0)))


def prorate_size(size: Column, numerator: Column, denominator: Column) -> Column:
    """Return `size * numerator / denominator` rounded down, using exact arithmetic. Null if `denominator` is zero."""
    product = size.cast("decimal(19, 0)") * numerator.cast("decimal(17, 0)")
    denominator = nullif(denominator, lit(0))
    return call_function("div", product - pmod(product, denominator), denominator)


def format_size(size: Column) -> Column:
    """Format a byte count like `0.062 GB`, in units of 1024^3 bytes rounded half-even to three decimals."""
    gigabytes = bround(size / 1024**3, 3)
    return when(size.isNull(), UNKNOWN_SIZE_LABEL).otherwise(
        format_string("%.3f GB", gigabytes)
    )
