"""Monetary arithmetic. Amounts use exact decimals; only ratios use floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod
from pyspark.sql.types import DataType, DecimalType

from adledger.schemas import DOUBLE, METRIC, MONEY_SUM


def micros_to_units(micros: Column) -> Column:
    """Convert micros (millionths) to currency units without loss of precision."""
    return (micros.cast(DecimalType(18, 0)) * lit(Decimal("0.000001"))).cast(METRIC)


def round_money(amount: Column) -> Column:
    """Round to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(amount, 2).cast(MONEY_SUM)


def sum_or_zero(column: str | Column, data_type: DataType) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0)).cast(data_type)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    operands = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(*(operand.cast(DOUBLE) for operand in operands))


def percent(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for two integers, rounded HALF_UP to two decimal places.

    The quotient is truncated to three decimal places before rounding. Plain decimal division
    would cause double rounding, which could round up a value just below the midpoint.
    """
    scaled_part = part.cast(DecimalType(19, 0)) * 100_000
    truncated = try_divide(scaled_part - try_mod(scaled_part, total), total)
    return round_money(truncated.cast(DecimalType(25, 0)) * lit(Decimal("0.001")))
