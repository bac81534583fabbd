"""Constants and column expressions for interpreting the codes and amounts in the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, substring, when
from pyspark.sql.types import FractionalType, IntegralType

from recorte.functions.text import is_digits, full_match, zero_pad

MUNICIPALITY_DIGITS = 7
MUNICIPALITY_CODE = f"[0-9]{{{MUNICIPALITY_DIGITS}}}"
ACTIVITY_DIGITS = 7
OCCUPATION_DIGITS = 6

# Values of `situacao_cadastral`, `identificador_matriz_filial` and `sexo`.
ACTIVE, CLOSED = "2", "8"
HEAD_OFFICE, BRANCH = "1", "2"
MAN, WOMAN = "1", "2"


def is_municipality_code(code: Column | str) -> Column:
    """Check whether `code` matches the municipality code format. No check-digit validation or lookup is done."""
    return full_match(code, MUNICIPALITY_CODE)


def has_numeric_codes(df: DataFrame) -> bool:
    """Return whether `df` stores its municipality codes as integers."""
    return isinstance(df.schema["id_municipio"].dataType, IntegralType)


def municipality_code(df: DataFrame) -> Column:
    """Return `id_municipio` as a string, restoring the leading zeros of whole numbers."""
    code = col("id_municipio")
    if isinstance(df.schema["id_municipio"].dataType, FractionalType):
        long_code = code.try_cast("long")
        return when(
            long_code == code, zero_pad(long_code, MUNICIPALITY_DIGITS)
        ).otherwise(code.cast("string"))
    return (
        zero_pad(code, MUNICIPALITY_DIGITS)
        if has_numeric_codes(df)
        else code.cast("string")
    )


def is_activity_code(code: Column | str) -> Column:
    """Check whether `code` is a full activity code."""
    return is_digits(code, ACTIVITY_DIGITS)


def is_occupation_code(code: Column | str) -> Column:
    """Check whether `code` is an occupation code rather than a placeholder."""
    return is_digits(code, OCCUPATION_DIGITS)


def division(activity_code: Column | str) -> Column:
    """Return the economic division (first two digits) of a full activity code, or null for any other value."""
    return when(is_activity_code(activity_code), substring(activity_code, 1, 2))


def positive_amount_or_null(name: str) -> Column:
    """Return column `name` if finite and positive, else null. Spark orders NaN above infinity, so it is excluded."""
    amount = col(name)
    return when((amount > 0) & (amount < float("inf")), amount)


def is_year_end_job() -> Column:
    """Check whether an employment link was active on 31 December."""
    return col("vinculo_ativo_3112") == 1


def is_active_establishment() -> Column:
    """Check whether an establishment's registry status is active."""
    return col("situacao_cadastral") == ACTIVE


def is_admission() -> Column:
    """Check whether a movement is an admission (the start of a job)."""
    return col("saldo_movimentacao") == 1


def is_separation() -> Column:
    """Check whether a movement is a separation (the end of a job)."""
    return col("saldo_movimentacao") == -1


def is_admission_or_separation() -> Column:
    """Check whether a movement is an admission or a separation."""
    return col("saldo_movimentacao").isin(1, -1)


def net_jobs() -> Column:
    """Aggregate admissions minus separations, ignoring other movements."""
    return count_if(is_admission()) - count_if(is_separation())


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts without overflow or precision loss, so that fractions can be compared exactly."""
    left, right = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
