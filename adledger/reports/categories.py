"""Sales by product category, a dimension that the mart does not include."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from adledger.functions.dates import month_start
from adledger.functions.money import safe_divide, sum_or_zero
from adledger.functions.tags import normalize_text, is_paid
from adledger.operators.groups import with_group_sums
from adledger.schemas import MONEY_SUM
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings


def monthly_sales(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales, refunds and shares per month and category (trimmed and case-insensitive).

    Categories are free text, so monthly totals avoid sending all of a month's categories to one task.
    """
    amount = col("order_amount_rub")
    sale_amount = when(amount > 0, amount)
    totals = orders.groupBy(
        month_start("order_date").alias("month"),
        normalize_text("product_category").alias("category"),
    ).agg(
        count("*").alias("order_rows"),
        count_distinct("customer_id").alias("customers"),
        count(sale_amount).alias("sale_rows"),
        sum_or_zero(sale_amount, MONEY_SUM).alias("sales"),
        sum_or_zero(when(amount < 0, -amount), MONEY_SUM).alias("refunds"),
        sum_or_zero(when(is_paid(settings), sale_amount), MONEY_SUM).alias(
            "paid_sales"
        ),
    )
    materialized = materialize(totals, "category-totals")
    return with_group_sums(
        materialized, ["month"], "category", {"all_sales": "sales"}
    ).select(
        *("month", "category", "order_rows", "customers", "sales", "refunds"),
        (col("sales") - col("refunds")).cast(MONEY_SUM).alias("revenue"),
        safe_divide("sales", "sale_rows").alias("average_sale"),
        safe_divide("paid_sales", "sales").alias("paid_share"),
        safe_divide("sales", "all_sales").alias("sales_share"),
    )
