"""Row-level UTM tagging and channel attribution for orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    isnotnull,
    last,
    lit,
    when,
)

from adledger.functions.tags import (
    attributed_tag,
    default_campaign,
    default_medium,
    first_matching_label,
    is_paid,
    null_if_empty,
)
from adledger.operators.frames import any_null
from adledger.operators.hot_keys import look_up
from adledger.scratch import materialize
from adledger.settings import DEFAULT_SETTINGS, Settings

_CUSTOMER_DAY_KEY = ("customer_id", "order_date")


def with_campaign(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``is_paid`` and the ``attributed_campaign`` derived from the product category."""
    return orders.withColumns(
        {"is_paid": is_paid(settings), "attributed_campaign": attributed_tag(settings)}
    )


def with_default_tags(orders: DataFrame) -> DataFrame:
    """Fill null or empty medium and campaign tags with channel defaults, flagged by ``filled``."""
    channel = col("utm_source")
    defaults = {
        "utm_medium": default_medium(channel),
        "utm_campaign": default_campaign(channel),
    }
    tags, filled = {}, lit(False)
    for name, default in defaults.items():
        existing_tag = null_if_empty(col(name))
        tags[name] = coalesce(existing_tag, default)
        filled |= existing_tag.isNull() & default.isNotNull()
    return orders.withColumns({**tags, "filled": filled})


def with_last_paid_channel(
    orders: DataFrame, max_days: int = 30, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the ``credited_source`` and ``touch_date`` of each order's last paid touch.

    A paid order uses its own channel and date. Any other order uses those of the customer's
    latest paid order in the preceding ``max_days``, if there is one.

    The window runs over one row per customer and day, so its cost is bounded by the number of
    days even for a skewed key, such as a shared account with a third of all orders.
    """
    paid = is_paid(settings)
    needs_lookup = ~paid & ~any_null(_CUSTOMER_DAY_KEY)
    touch_columns = {
        "credited_source": col("utm_source"),
        "touch_date": col("order_date"),
    }
    resolved_orders = orders.filter(~needs_lookup).withColumns(
        {name: when(paid, value) for name, value in touch_columns.items()}
    )
    last_touches = materialize(
        _get_last_paid_touches(orders, max_days, settings), "credits"
    )
    return resolved_orders.unionByName(
        look_up(orders.filter(needs_lookup), last_touches, _CUSTOMER_DAY_KEY)
    )


def _get_last_paid_touches(
    orders: DataFrame, max_days: int, settings: Settings
) -> DataFrame:
    """Return the last paid touch in the prior ``max_days`` per customer-day with unpaid orders."""
    # Using max on timestamps keeps this a hash aggregate; aggregating strings would force a sort.
    latest_by_channel = {
        channel: F.max(when(col("utm_source") == channel, col("received_at")))
        for channel in sorted(settings.paid_channels)
    }
    latest_paid_ts = F.max(when(is_paid(settings), col("received_at")))
    last_channel = first_matching_label(
        (ts == latest_paid_ts, name) for name, ts in latest_by_channel.items()
    )
    prior_days_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    paid_date = when(isnotnull("channel"), col("order_date"))
    return (
        orders.dropna(subset=_CUSTOMER_DAY_KEY)
        .groupBy(*_CUSTOMER_DAY_KEY)
        .agg(
            last_channel.alias("channel"),
            bool_or(~is_paid(settings)).alias("has_unpaid"),
        )
        .select(
            "*",
            last("channel", ignorenulls=True)
            .over(prior_days_window)
            .alias("credited_source"),
            F.max(paid_date).over(prior_days_window).alias("touch_date"),
        )
        .filter(col("has_unpaid") & (datediff("order_date", "touch_date") <= max_days))
        .drop("channel", "has_unpaid")
    )
