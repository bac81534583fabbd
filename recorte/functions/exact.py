"""Lossless type widening and schema alignment for tables from different releases."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, to_json, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from recorte.frames import column, union_all
from recorte.functions.instants import to_utc_ntz, from_utc_ntz, format_utc_iso

INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
MAX_DECIMAL_DIGITS = 38
LARGEST_EXACT_DOUBLE = 2**53


def find_common_type(data_types: Iterable[DataType], has_large_ints: bool) -> DataType:
    """Return a type that represents all values of `data_types` losslessly, falling back to string.

    `has_large_ints` indicates whether the data contains an integer that would lose precision as a double.
    """
    types = {dtype for dtype in data_types if not isinstance(dtype, NullType)}
    integers = {dtype for dtype in types if isinstance(dtype, IntegralType)}
    decimals = {dtype for dtype in types if isinstance(dtype, DecimalType)}
    if decimals and types == integers | decimals:
        scale = max(dtype.scale for dtype in decimals)
        digits = [dtype.precision - dtype.scale for dtype in decimals] + [
            INTEGER_DIGITS[type(dtype)] for dtype in integers
        ]
        precision = max(digits) + scale
        return (
            DecimalType(precision, scale)
            if precision <= MAX_DECIMAL_DIGITS
            else StringType()
        )
    if len(types) == 1:
        return types.pop()
    if types and types == integers:
        return LongType()
    if types and not has_large_ints and types <= integers | {FloatType(), DoubleType()}:
        return DoubleType()
    return StringType()


def union_lossless(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like `union_all`, but first widen each column to the type chosen by `find_common_type`.

    Data is scanned only for columns that mix long and floating-point types, to check whether double is lossless.
    """
    occurrences_by_column = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            occurrences_by_column[field.name.lower()].append((df, field.dataType))
    target_types = {}
    for name, occurrences in occurrences_by_column.items():
        dtypes = {dtype for _, dtype in occurrences}
        if len(dtypes) > 1:
            is_large = ~column(name).between(
                -LARGEST_EXACT_DOUBLE, LARGEST_EXACT_DOUBLE
            )
            is_lossy = (
                not df.filter(is_large).isEmpty()
                for df, dtype in occurrences
                if dtype == LongType()
            )
            target_types[name] = find_common_type(
                dtypes,
                find_common_type(dtypes, False) == DoubleType() and any(is_lossy),
            )

    def widen_columns(df: DataFrame) -> DataFrame:
        casts = [
            (field, target_types[field.name.lower()])
            for field in df.schema
            if field.name.lower() in target_types
        ]
        return df.withColumns(
            {
                field.name: _try_cast_utc(column(field.name), field.dataType, dtype)
                for field, dtype in casts
            }
        )

    return union_all(map(widen_columns, dfs) if target_types else dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, filling missing ones with null. A lossy cast fails when evaluated."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def conform_column(name: str, target_type: DataType) -> Column:
        if name.lower() not in source_types:
            return lit(None).cast(target_type)
        value = column(name)
        source_type = source_types[name.lower()]
        converted = _try_cast_utc(value, source_type, target_type)
        if target_type in (source_type, StringType()):
            return converted
        message = concat(
            lit(f"{name} cannot be {target_type.simpleString()}, as it holds "),
            value.cast("string"),
        )
        return when(
            _try_cast_utc(converted, target_type, source_type).eqNullSafe(value),
            converted,
        ).otherwise(raise_error(message))

    return df.select(
        *(
            conform_column(field.name, field.dataType).alias(field.name)
            for field in schema
        )
    )


def _try_cast_utc(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast independently of the session time zone, treating naive timestamps as UTC. Return null if the cast fails."""
    if source_type == target_type:
        return value
    if target_type == StringType():
        if isinstance(source_type, ArrayType | MapType | StructType):
            return to_json(
                value,
                {
                    "timeZone": "UTC",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                },
            )
        return (
            format_utc_iso(value)
            if source_type == TimestampType()
            else value.cast(target_type)
        )
    if source_type == TimestampType():
        return to_utc_ntz(value).try_cast(target_type)
    return (
        from_utc_ntz(value.try_cast("timestamp_ntz"))
        if target_type == TimestampType()
        else value.try_cast(target_type)
    )
