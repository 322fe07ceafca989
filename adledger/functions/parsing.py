"""Strict parsing of dates and numbers from string columns.

Spark's casts accept padding, exponents and partial dates. A report containing such values has
probably changed format, so these expressions reject them.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DateType, DecimalType, LongType


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case LongType():
            return "-?[0-9]{1,18}"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?"
    raise TypeError(f"no text format for {data_type.simpleString()}")


def is_castable(col_name: str, data_type: DataType) -> Column:
    """Check whether a string column is null or casts exactly to ``data_type``, without rounding.

    The result is never null.
    """
    column = col(col_name)
    is_valid = column.rlike(rf"\A{_pattern_for_type(data_type)}\z")
    if isinstance(data_type, DateType):
        is_valid &= column.try_cast(data_type).isNotNull()
    return column.isNull() | is_valid


def safe_casts(column_types: Mapping[str, DataType]) -> dict[str, Column]:
    """Build cast expressions for string columns validated by :func:`is_castable`.

    The casts must never raise, because Spark may evaluate them before the validation filter.
    """
    return {
        name: col(name).try_cast(data_type) for name, data_type in column_types.items()
    }
