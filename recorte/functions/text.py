"""Column expressions for cleaning and formatting strings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    expr,
    format_string,
    lit,
    lpad,
    regexp_like,
    sort_array,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `^` and `$`, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def is_digits(text: Column | str, length: int) -> Column:
    """Check whether `text` consists of exactly `length` ASCII digits."""
    return full_match(text, f"[0-9]{{{length}}}")


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad an integer to at least `width` characters. `lpad` is the fast path, but would truncate longer values."""
    return when(
        number.between(0, 10**width - 1), lpad(number.cast("string"), width, "0")
    ).when(number.isNotNull(), format_string(f"%0{width}d", number))


def sort_and_pipe_join(values: Column) -> Column:
    """Sort an array in ascending order and join it with `|`. An empty array yields an empty string."""
    return array_join(sort_array(values).cast("array<string>"), "|")


def _sql_literals(values: Sequence[str | int]) -> str:
    """Render codes, labels or integers as SQL literals. Parsing takes one JVM call; `lit` takes several per value."""
    for value in values:
        if not re.fullmatch(r"[\w+-]+", str(value), re.ASCII):
            raise ValueError(f"{value!r} is not a plain code, label or integer.")
    return ", ".join(map(repr, values))


def text_array(values: Sequence[str]) -> Column:
    """Build an array literal of plain codes or labels, typed as `array<string>` even when empty."""
    return expr(f"CAST(array({_sql_literals(values)}) AS array<string>)")


def is_one_of(column_name: str, values: Sequence[str | int]) -> Column:
    """Build the equivalent of `isin` for long lists of plain codes or integers."""
    return expr(f"{column_name} IN ({_sql_literals(values)})") if values else lit(False)
