"""Arithmetic shared by scores and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY_DECIMALS = 12
SCORE_DECIMALS = 9


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def square(values: Column) -> Column:
    """Square as a double, which is exact for typical counts and avoids overflow for large ones."""
    return values.cast("double") * values


def exact_product(left: str, right: str) -> Column:
    """Multiply two integer columns as decimals, so the product of any two longs is exact."""
    return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")


def similarity_key(similarity: Column) -> Column:
    """Return a quantized sort key for similarities, so floating-point error doesn't break ties."""
    return _quantize(similarity, SIMILARITY_DECIMALS)


def score_key(score: Column) -> Column:
    """Return a quantized sort key for scores, so summation order doesn't break ties."""
    return _quantize(score, SCORE_DECIMALS)


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def power_of_two_floor(count: Column) -> Column:
    """Round a positive integer down to a power of two, without floating-point logarithms."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )


def _quantize(value: Column, decimals: int) -> Column:
    # Spark's built-in rounding allocates a BigDecimal per row, which is slow over all song pairs.
    return F.floor(value * 10.0**decimals + 0.5)
