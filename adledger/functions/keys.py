"""Expressions for standardized order and customer business keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
)

from adledger.schemas import DATE


def order_key(order_date: Column, number: Column) -> Column:
    """Build an ``ORD_<yyyyMMdd>_<number>`` key, or null if the date is null."""
    return concat(lit("ORD_"), date_format(order_date, "yyyyMMdd"), lit("_"), number)


def parse_order_key_date(order_id: Column) -> Column:
    """Extract the date embedded in an order ID, or null if it contains no valid date."""
    digits = regexp_extract(order_id, r"_((?:19|20)[0-9]{6})_", 1)
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast(DATE)


def customer_key(customer_id: Column) -> Column:
    """Build a ``CUST_<digits>`` key from the ID's first digit sequence, or null if it has none."""
    return concat(lit("CUST_"), regexp_substr(customer_id, lit("[0-9]+")))
