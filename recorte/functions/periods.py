"""The three time grains of the source tables: years, months and snapshot dates."""

import functools
import operator
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    shiftleft,
    unix_date,
    unix_seconds,
)

from recorte.frames import all_not_null
from recorte.functions.text import is_one_of, zero_pad

MONTH_LABEL_PATTERN = "(-?[0-9]+)-(-?[0-9]+)"
SECONDS_PER_DAY = 86_400


class Bounds(NamedTuple):
    """An inclusive period range. `None` leaves that side unbounded."""

    first: int | str | None = None
    last: int | str | None = None


UNBOUNDED = Bounds()


class Grain(ABC):
    """A time granularity that defines how a source table represents each row's period."""

    columns: tuple[str, ...]
    """The source columns that hold the period."""

    bound_names: tuple[str, str]
    """The config keys for the first and last period to extract."""

    @abstractmethod
    def label(self) -> Column:
        """Format a row's period as a string, or return null if any period column is null."""

    @abstractmethod
    def parse(self, label: Column) -> list[Column]:
        """Parse a label into its period columns."""

    @abstractmethod
    def ordinal(self) -> Column:
        """Return a numeric sort key that orders periods chronologically."""

    @abstractmethod
    def among(self, labels: Sequence[str]) -> Column:
        """Check whether a row's period is in `labels`, using the raw columns to allow predicate pushdown."""

    def is_known(self) -> Column:
        """Check that all period columns are non-null."""
        return all_not_null(*self.columns)

    def within(self, label: Column, first: Column, last: Column) -> Column:
        """Check whether a label is within inclusive bounds. A null or empty bound leaves that side unbounded.

        The comparison is lexicographic, so an upper bound of `2023` excludes `2023-01`.
        """
        first = coalesce(first, lit(""))
        last = coalesce(last, lit(""))
        return (label >= first) & ((last == "") | (label <= last))

    def selects(self, label: Column, bounds: Bounds) -> Column:
        """Apply `within` with literal bounds."""
        return (
            self.within(label, lit(bounds.first), lit(bounds.last))
            if bounds != UNBOUNDED
            else lit(True)
        )


class Years(Grain):
    """Yearly grain with labels like `2023`. Bounds are compared numerically."""

    columns = ("ano",)
    bound_names = ("ano_inicial", "ano_final")

    def label(self) -> Column:
        return col("ano").cast("long").cast("string")

    def parse(self, label: Column) -> list[Column]:
        return [label.try_cast("int").alias("ano")]

    def ordinal(self) -> Column:
        return col("ano").cast("long")

    def among(self, labels: Sequence[str]) -> Column:
        return is_one_of("ano", [int(label) for label in labels])

    def within(self, label: Column, first: Column, last: Column) -> Column:
        year = label.try_cast("long")
        return (first.isNull() | (year >= first)) & (last.isNull() | (year <= last))


class Months(Grain):
    """Monthly grain with labels like `2023-01`."""

    columns = ("ano", "mes")
    bound_names = ("competencia_inicial", "competencia_final")

    def label(self) -> Column:
        year, month = (col(name).cast("long") for name in self.columns)
        return concat(zero_pad(year, 4), lit("-"), zero_pad(month, 2))

    def parse(self, label: Column) -> list[Column]:
        groups = enumerate(self.columns, start=1)
        return [
            regexp_extract(label, MONTH_LABEL_PATTERN, group)
            .try_cast("int")
            .alias(name)
            for group, name in groups
        ]

    def ordinal(self) -> Column:
        return shiftleft(col("ano").cast("long"), 32) + col("mes").cast("long")

    def among(self, labels: Sequence[str]) -> Column:
        months_by_year = defaultdict(list)
        for label in labels:
            year, month = re.fullmatch(MONTH_LABEL_PATTERN, label).groups()
            months_by_year[int(year)].append(int(month))
        predicates = (
            is_one_of("ano", [year]) & is_one_of("mes", months)
            for year, months in months_by_year.items()
        )
        return functools.reduce(operator.or_, predicates, lit(False))


class Snapshots(Grain):
    """Snapshot-date grain with labels like `2023-03-11`."""

    columns = ("data",)
    bound_names = ("snapshot_inicial", "snapshot_final")

    def label(self) -> Column:
        return col("data").cast("date").cast("string")

    def parse(self, label: Column) -> list[Column]:
        return [label.try_cast("date").alias("data")]

    def ordinal(self) -> Column:
        return unix_date(col("data").cast("date")).cast("long")

    def among(self, labels: Sequence[str]) -> Column:
        return (
            col("data").cast("date").isin([lit(label).cast("date") for label in labels])
        )


YEARS = Years()
MONTHS = Months()
SNAPSHOTS = Snapshots()


def is_calendar_month() -> Column:
    """Check whether `ano` and `mes` form a valid calendar month."""
    return col("ano").isNotNull() & col("mes").between(1, 12)


def month_number() -> Column:
    """Convert `ano` and `mes` to months since January of year 0, so that differences are in calendar months."""
    return col("ano").cast("long") * 12 + col("mes") - 1


def year_and_month(month_index: Column) -> list[Column]:
    """Convert a `month_number` value back to `ano` and `mes` columns."""
    return [
        floor(month_index / 12).cast("int").alias("ano"),
        (pmod(month_index, lit(12)) + 1).cast("int").alias("mes"),
    ]


def utc_month_number(timestamp: Column | str) -> Column:
    """Return the month number of a timestamp in UTC, regardless of the session time zone."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return F.year(utc_date).cast("long") * 12 + F.month(utc_date) - 1
