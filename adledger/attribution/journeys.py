"""Revenue per channel under first-touch, last-touch and linear attribution models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    last,
    lit,
    posexplode,
    when,
)

from adledger.customers.history import known_orders
from adledger.functions.dates import month_start
from adledger.functions.money import sum_or_zero
from adledger.functions.tags import is_paid
from adledger.operators.series import calendar_window
from adledger.schemas import DOUBLE
from adledger.settings import DEFAULT_SETTINGS, Settings

# Fallback channel for journeys with no paid order.
_UNPAID_CHANNEL = "unpaid"


def compare_attribution_models(
    orders: DataFrame, lookback_days: int = 90, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly revenue per channel under ``first_touch``, ``last_touch`` and ``linear``.

    A journey consists of a customer's paid orders on a given day and in the preceding
    ``lookback_days``. That day's revenue is attributed to the journey's first day, to its last
    day, or evenly to all its orders; orders on the same day get equal weight. ``first_touch``
    favors channels that start journeys which end on other channels. Each model sums to the total
    revenue of the orders that have a customer and a date.
    """
    channels = settings.paid_channels
    # Conditions for counting daily paid orders: one per channel, then one for the total.
    touch_conditions = [
        *(col("utm_source") == channel for channel in channels),
        is_paid(settings),
    ]
    touches = col("touches")
    total_index = len(channels)
    journey_window = calendar_window(["customer_id"], -lookback_days, 0, "order_date")
    paid_touches = when(touches[total_index] > 0, touches)
    models = {
        "first_touch": first(paid_touches, ignorenulls=True).over(journey_window),
        "last_touch": last(paid_touches, ignorenulls=True).over(journey_window),
        "linear": array(
            [
                F.sum(paid_touches[i]).over(journey_window)
                for i in range(total_index + 1)
            ]
        ),
    }

    def sum_attributed_revenue(model: str) -> Column:
        counts, index = col(model), col("place")
        unpaid_share = counts[total_index].isNull().cast(DOUBLE)
        share = when(
            index < total_index, counts[index] / counts[total_index]
        ).otherwise(unpaid_share)
        return sum_or_zero(col("revenue") * share, DOUBLE).alias(model)

    return (
        known_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum("order_amount_rub").alias("revenue"),
            array([count_if(condition) for condition in touch_conditions]).alias(
                "touches"
            ),
        )
        .withColumns(models)
        .select(
            "*", posexplode(lit([*channels, _UNPAID_CHANNEL])).alias("place", "channel")
        )
        .groupBy(month_start("order_date").alias("month"), "channel")
        .agg(*map(sum_attributed_revenue, models))
    )
