"""Publish the mart as a dashboard star schema: facts plus campaign and calendar dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year, zeroifnull

from adledger import files
from adledger.functions.dates import month_start, week_start
from adledger.operators.frames import conform_to_schema, null_safe_join
from adledger.operators.hot_keys import look_up
from adledger.operators.ordering import with_row_number
from adledger.operators.series import date_spine
from adledger.schemas import (
    CAMPAIGN_KEY,
    DATE,
    INT,
    LONG,
    MART,
    STRING,
    TableSpec,
    schema,
)
from adledger.scratch import materialize
from adledger.sinks.table import DatePartitionedTable

FACTS = TableSpec(
    "campaign_facts",
    schema(
        campaign_key=LONG,
        **{
            name: dtype
            for name, dtype in MART.types.items()
            if name not in CAMPAIGN_KEY
        },
    ),
    key=("date", "campaign_key"),
)
CAMPAIGNS = TableSpec(
    "campaigns", schema(source=STRING, campaign=STRING, campaign_key=LONG), CAMPAIGN_KEY
)
CALENDAR = TableSpec(
    "calendar", schema(date=DATE, week=DATE, month=DATE, year=INT), ("date",)
)


@dataclass(frozen=True)
class Dashboard:
    """The fact table and its two dimensions, stored in a dedicated directory.

    Dimensions are append-only and written before the facts that reference them. Surrogate keys
    are therefore stable across refreshes, and an interrupted run leaves no orphaned facts.
    """

    spark: SparkSession
    root: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the fact table or a dimension. The result is empty before the first run."""
        if spec is FACTS:
            return DatePartitionedTable(self.spark, self._path(FACTS), FACTS).read()
        files.make_folder(self.spark, self._path(spec))
        return self.spark.read.schema(spec.schema).parquet(self._path(spec))

    def publish(self, mart: DataFrame) -> None:
        """Overwrite the facts from a stored mart, giving new campaigns the next surrogate keys."""
        (max_key,) = self.read(CAMPAIGNS).agg(zeroifnull(F.max("campaign_key"))).first()
        if (
            new_campaigns := self._unlisted(
                CAMPAIGNS, mart.select(*CAMPAIGN_KEY).distinct()
            )
        ) is not None:
            surrogate_key = col("number") + max_key + 1
            self._add(
                CAMPAIGNS,
                with_row_number(new_campaigns, [], CAMPAIGN_KEY).withColumn(
                    "campaign_key", surrogate_key
                ),
            )

        min_date, max_date = mart.agg(F.min("date"), F.max("date")).first()
        new_dates = (
            self._unlisted(CALENDAR, date_spine(self.spark, min_date, max_date))
            if min_date
            else None
        )
        if new_dates is not None:
            periods = {"week": week_start, "month": month_start, "year": year}
            self._add(
                CALENDAR,
                new_dates.withColumns(
                    {name: func("date") for name, func in periods.items()}
                ),
            )

        facts = DatePartitionedTable(self.spark, self._path(FACTS), FACTS)
        facts.rewrite(facts.dates(), look_up(mart, self.read(CAMPAIGNS), CAMPAIGN_KEY))

    def _unlisted(self, spec: TableSpec, df: DataFrame) -> DataFrame | None:
        new_df = materialize(
            null_safe_join(df, self.read(spec), spec.key, "left_anti"), "new"
        )
        return None if new_df.isEmpty() else new_df

    def _add(self, spec: TableSpec, df: DataFrame) -> None:
        conform_to_schema(df, spec.schema).hint("rebalance").write.parquet(
            self._path(spec), mode="append"
        )

    def _path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"
