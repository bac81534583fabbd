"""The cohort: the ordered list of municipalities to extract, split into batches."""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    floor,
    sha2,
    shiftright,
    transform,
)

from recorte.errors import SettingsError
from recorte.frames import hash_join_condition, create_local_df, require_columns
from recorte.functions.codes import (
    MUNICIPALITY_CODE,
    has_numeric_codes,
    is_municipality_code,
    municipality_code,
)
from recorte.functions.text import is_one_of, sort_and_pipe_join, strip
from recorte.operators.ranking import with_position
from recorte.settings import DEFAULT_BATCH_SIZE
from recorte.workspace import broadcast_if_small, materialize

# Lists up to this size are inlined in query plans as constants. Brazil has under 6,000 municipalities.
MAX_CONSTANT_CODES = 20_000
# Lists of valid codes up to this size are also pushed down to the scan, enabling partition and row group pruning.
MAX_PUSHDOWN_CODES = 1_000
MAX_CODES_IN_MESSAGE = 100


def batch_number(position: Column, batch_size: Column | int) -> Column:
    """Return the 1-based batch number for a 1-based `position`. Only the last batch may be partial."""
    return (floor((position - 1) / batch_size) + 1).cast("int")


def batch_identity_aggregates() -> list[Column]:
    """Return the aggregates that identify a batch: its member codes (`municipios`) and their hash (`lote_hash`)."""
    codes = sort_and_pipe_join(collect_list("id_municipio"))
    return [sha2(codes, 256).alias("lote_hash"), codes.alias("municipios")]


def normalize_codes(codes: Column) -> Column:
    """Trim an array of codes, drop nulls and blanks, and deduplicate it, keeping first occurrences in order."""
    stripped = transform(coalesce(codes, array()), strip)
    return array_distinct(F.filter(stripped, lambda code: code != ""))


def deduplicate_codes(list_df: DataFrame) -> DataFrame:
    """Return each distinct trimmed, non-blank `id_municipio` with its first line number (`linha`)."""
    codes = list_df.withColumn(
        "id_municipio", strip(municipality_code(list_df))
    ).filter(col("id_municipio") != "")
    return codes.groupBy("id_municipio").agg(F.min("linha").alias("linha"))


def find_malformed_codes(members: DataFrame) -> DataFrame:
    """Return the members whose code is not exactly seven digits."""
    return members.filter(~is_municipality_code("id_municipio"))


@dataclass(frozen=True, eq=False)
class Cohort:
    """A cleaned municipality list. `members` has the columns `id_municipio`, `position` and `lote`."""

    members: DataFrame
    size: int
    batch_size: int
    pushed_codes: tuple[str, ...] | None = None

    @classmethod
    def from_list(
        cls, list_df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> "Cohort":
        """Build a cohort from a table of `id_municipio` codes, ordered by its integer `linha` column."""
        if batch_size < 1:
            raise SettingsError(f"The batch size must be at least 1, not {batch_size}.")
        deduplicated = deduplicate_codes(
            require_columns(list_df, ["linha", "id_municipio"], "The municipality list")
        )
        sort_keys = ["linha", "id_municipio"]
        codes = tuple(
            row.id_municipio
            for row in deduplicated.orderBy(*sort_keys).take(MAX_CONSTANT_CODES + 1)
        )
        if len(codes) <= MAX_CONSTANT_CODES:
            size = len(codes)
            schema = "id_municipio string, position int"
            numbered = create_local_df(
                list_df.sparkSession,
                schema,
                id_municipio=codes,
                position=range(1, size + 1),
            )
            all_valid = all(re.fullmatch(MUNICIPALITY_CODE, code) for code in codes)
            pushed_codes = codes if all_valid and size <= MAX_PUSHDOWN_CODES else None
        else:
            numbered = materialize(
                with_position(
                    deduplicated, [], sort_keys, shiftright("linha", 16)
                ).drop("linha")
            )
            size, pushed_codes = numbered.count(), None
        return cls(
            numbered.withColumn("lote", batch_number(col("position"), batch_size)),
            size,
            batch_size,
            pushed_codes,
        )

    @classmethod
    def from_codes(
        cls,
        spark: SparkSession,
        codes: Iterable[str | int | None],
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> "Cohort":
        """Build a cohort from an in-memory list of codes."""
        code_strings = [str(code) for code in codes if code is not None]
        list_df = create_local_df(
            spark,
            "linha long, id_municipio string",
            linha=range(len(code_strings)),
            id_municipio=code_strings,
        )
        return cls.from_list(list_df, batch_size)

    @classmethod
    def nationwide(cls, records: DataFrame, batch_size: int) -> "Cohort":
        """Build a cohort from every distinct seven-digit code in `records`, in ascending order."""
        codes = records.select(
            municipality_code(records).alias("id_municipio")
        ).distinct()
        valid_codes = codes.filter(is_municipality_code("id_municipio"))
        return cls.from_list(
            valid_codes.withColumn("linha", col("id_municipio").try_cast("long")),
            batch_size,
        )

    @property
    def batch_count(self) -> int:
        """The number of batches."""
        return math.ceil(self.size / self.batch_size)

    def require_valid(self) -> "Cohort":
        """Return this cohort, or raise `SettingsError` if it is empty or has a code that is not seven digits."""
        if self.size == 0:
            raise SettingsError("The municipality list is empty.")
        if self.pushed_codes is not None:
            return self
        malformed = find_malformed_codes(self.members)
        if examples := [
            row.id_municipio
            for row in malformed.orderBy("position").take(MAX_CODES_IN_MESSAGE)
        ]:
            raise SettingsError(
                f"{malformed.count()} municipality code(s) are not seven digits: {examples}"
            )
        return self

    def batches(self) -> DataFrame:
        """Return `lote`, `lote_hash` and `municipios` for each batch."""
        return self.members.groupBy("lote").agg(*batch_identity_aggregates())

    def restrict(self, records: DataFrame) -> DataFrame:
        """Filter `records` to those whose `id_municipio` exactly matches a cohort code. Source codes aren't trimmed."""
        if self.pushed_codes is not None:
            return self._prefiltered(records)
        return records.join(
            self._lookup(), municipality_code(records) == col("_member"), "left_semi"
        )

    def route(self, records: DataFrame) -> DataFrame:
        """Filter `records` to the cohort and append the batch number as `lote`."""
        is_member = hash_join_condition([municipality_code(records)], [col("_member")])
        return (
            self._prefiltered(records).join(self._lookup(), is_member).drop("_member")
        )

    def with_batch(self, records: DataFrame, name: str) -> DataFrame:
        """Append the batch number to all `records` as column `name`, which is null for codes outside the cohort."""
        lookup = self._lookup().withColumnRenamed("lote", name)
        return records.join(
            lookup, municipality_code(records) == col("_member"), "left"
        ).drop("_member")

    def _lookup(self) -> DataFrame:
        return broadcast_if_small(
            self.members.select(col("id_municipio").alias("_member"), "lote"), self.size
        )

    def _prefiltered(self, records: DataFrame) -> DataFrame:
        if self.pushed_codes is None:
            return records
        codes = (
            list(map(int, self.pushed_codes))
            if has_numeric_codes(records)
            else self.pushed_codes
        )
        return records.filter(is_one_of("id_municipio", codes))
