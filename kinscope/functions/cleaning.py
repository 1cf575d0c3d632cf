"""Column expressions that clean loosely typed source values without raising errors."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, nullif, when, zeroifnull

# A decimal string with optional sign, fraction, exponent and surrounding spaces. A plain cast is
# too lenient: it also accepts '30d', '1f', 'NaN' and hexadecimal.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Nothing is trimmed, so whitespace-only values are kept."""
    return nullif(text, lit(""))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def coerce_numeric(value: Column) -> Column:
    """Cast a finite number or its decimal string to double; return null for anything else."""
    text = value.cast("string")
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero, returning 0 for null or on 32-bit integer overflow."""
    return zeroifnull(number.try_cast("int"))


def recode_values(value: Column, mapping: Mapping[object, object]) -> Column:
    """Replace values according to `mapping`, leaving unmapped values unchanged."""
    recoded = value
    for old, new in mapping.items():
        recoded = when(value == old, new).otherwise(recoded)
    return recoded


def clamp_non_negative(number: Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(lit(0.0), number)


def code_in(value: Column, codes: Iterable[int]) -> Column:
    """Check whether a code, stored as an integer or its exact string form, is in `codes`.

    Returns null for a null code. On a string column the predicate is pushed down to the scan.
    """
    return value.cast("string").isin([str(code) for code in codes])


def code_not_in(value: Column, codes: Iterable[int]) -> Column:
    """Negate `code_in`, returning true for a null code."""
    return coalesce(~code_in(value, codes), lit(True))
