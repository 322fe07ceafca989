"""Explicit schemas and keys for all tables. No reader in the library uses schema inference."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Costs and conversions keep six decimal places; only final report values are rounded to kopecks.
METRIC = DecimalType(18, 6)
METRIC_IN_ROUBLES = DecimalType(20, 6)
METRIC_SUM = DecimalType(28, 6)
MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(24, 2)
RATE = DecimalType(9, 4)

TAGS = ("utm_source", "utm_medium", "utm_campaign")
METRICS = ("impressions", "clicks", "cost", "conversions")
CAMPAIGN_KEY = ("source", "campaign")
AD_GROUP_KEY = (*CAMPAIGN_KEY, "ad_group")

# Columns that hold ingestion metadata rather than business data.
METADATA_COLUMNS = (
    "row_id",
    "fetched_at",
    "loaded_at",
    "received_at",
    "raw_checksum",
    "fixed_rate",
)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema, key columns and date partition column."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    date_column: str = "date"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    @property
    def content(self) -> StructType:
        """The schema without its metadata columns."""
        return StructType(
            [field for field in self.schema if field.name not in METADATA_COLUMNS]
        )

    def require_columns(
        self, input_columns: Collection[str], input_name: str = "the input"
    ) -> None:
        """Raise ``ValueError`` if the input is missing any non-metadata column."""
        if missing := [
            name for name in self.content.names if name not in input_columns
        ]:
            raise ValueError(
                f"{input_name} lacks the columns {', '.join(missing)} of {self.name}"
            )


_TAG_COLUMNS = dict.fromkeys(TAGS, STRING)

# Raw tables, using each platform's native column names and currency.

GOOGLE_ADS = TableSpec(
    "google_ads_data",
    schema(
        row_id=LONG,
        date=DATE,
        campaign_name=STRING,
        ad_group_name=STRING,
        impressions=LONG,
        clicks=LONG,
        cost_usd=METRIC,
        conversions=METRIC,
        **_TAG_COLUMNS,
        device=STRING,
        loaded_at=TIMESTAMP_NTZ,
    ),
    key=("date", "campaign_name", "ad_group_name"),
)

YANDEX_DIRECT = TableSpec(
    "yandex_direct_data",
    schema(
        row_id=LONG,
        date=DATE,
        campaign_title=STRING,
        banner_group=STRING,
        shows=LONG,
        clicks_count=LONG,
        spend_rub=METRIC,
        leads=METRIC,
        **_TAG_COLUMNS,
        device_type=STRING,
        loaded_at=TIMESTAMP_NTZ,
    ),
    key=("date", "campaign_title", "banner_group"),
)

FACEBOOK_ADS = TableSpec(
    "fb_ads_data",
    schema(
        row_id=LONG,
        date=DATE,
        campaign=STRING,
        ad_set=STRING,
        impr=LONG,
        clk=LONG,
        spent_usd=METRIC,
        actions=METRIC,
        ctr=DecimalType(9, 2),
        **_TAG_COLUMNS,
        placement=STRING,
        loaded_at=TIMESTAMP_NTZ,
    ),
    key=("date", "campaign", "ad_set"),
)

ORDERS = TableSpec(
    "crm_orders_data",
    schema(
        order_id=STRING,
        customer_id=STRING,
        order_date=DATE,
        order_amount_rub=MONEY,
        product_category=STRING,
        **_TAG_COLUMNS,
        received_at=TIMESTAMP_NTZ,
    ),
    key=("order_id",),
    date_column="order_date",
)

RAW_TABLES = (GOOGLE_ADS, YANDEX_DIRECT, FACEBOOK_ADS, ORDERS)

ORDER_FIELDS = tuple(ORDERS.content.names)

# Landing files as received from the platforms and the CRM; dates and numbers are still strings.

GOOGLE_RESPONSES = TableSpec(
    "google_ads_responses",
    schema(
        batch_id=LONG,
        results=ArrayType(
            schema(
                campaign=schema(name=STRING),
                ad_group=schema(name=STRING),
                metrics=schema(
                    impressions=STRING,
                    clicks=STRING,
                    cost_micros=STRING,
                    conversions=STRING,
                ),
                segments=schema(date=STRING),
            )
        ),
        fetched_at=TIMESTAMP_NTZ,
    ),
)

YANDEX_REPORT = TableSpec(
    "yandex_direct_report",
    schema(
        row_id=LONG,
        **dict.fromkeys(
            (*YANDEX_DIRECT.key, "shows", "clicks_count", "spend_rub", "leads"), STRING
        ),
        **_TAG_COLUMNS,
        fetched_at=TIMESTAMP_NTZ,
    ),
)

FACEBOOK_REPORT = TableSpec(
    "fb_ads_report",
    schema(
        row_id=LONG,
        **dict.fromkeys(
            (*FACEBOOK_ADS.key, "impr", "clk", "spent_usd", "actions"), STRING
        ),
        **_TAG_COLUMNS,
        fetched_at=TIMESTAMP_NTZ,
    ),
)

EXPORT_LINES = TableSpec(
    "crm_export_lines", schema(line_id=LONG, file_name=STRING, line=STRING)
)

# Manually maintained reference tables.

CAMPAIGN_RULES = TableSpec(
    "campaign_rules", schema(priority=LONG, keyword=STRING, utm_campaign=STRING)
)

USD_RATES = TableSpec("usd_rates", schema(rate_date=DATE, rub_per_usd=RATE))

INPUT_TABLES = (
    *RAW_TABLES,
    GOOGLE_RESPONSES,
    YANDEX_REPORT,
    FACEBOOK_REPORT,
    EXPORT_LINES,
    CAMPAIGN_RULES,
    USD_RATES,
)

# Derived tables.

ADS = TableSpec(
    "marketing_ads_normalized",
    schema(
        date=DATE,
        campaign=STRING,
        ad_group=STRING,
        source=STRING,
        impressions=LONG,
        clicks=LONG,
        cost_rub=METRIC_IN_ROUBLES,
        conversions=METRIC,
        **_TAG_COLUMNS,
        # Sum of the checksums of the underlying raw rows, used to detect stale ads.
        raw_checksum=LONG,
        # The RUB per USD rate in effect when the row was written.
        fixed_rate=DOUBLE,
    ),
    key=("date", "campaign", "ad_group", "source"),
)

SALES = TableSpec(
    "crm_sales_aggregated",
    schema(date=DATE, **_TAG_COLUMNS, orders=LONG, revenue=MONEY_SUM, customers=LONG),
    key=("date", *TAGS),
)

MART = TableSpec(
    "marketing_ads_crm_daily",
    schema(
        date=DATE,
        source=STRING,
        campaign=STRING,
        impressions=LONG,
        clicks=LONG,
        cost_rub=MONEY_SUM,
        conversions=METRIC_SUM,
        orders=LONG,
        revenue=MONEY_SUM,
        customers=LONG,
    ),
    key=("date", *CAMPAIGN_KEY),
)

DERIVED_TABLES = (ADS, SALES, MART)
