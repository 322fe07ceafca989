"""Test data builders. All names, IDs and metrics used in tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adledger.feeds import GOOGLE, Feed
from adledger.schemas import INPUT_TABLES, TableSpec


def june(day: int) -> date:
    return date(2025, 6, day)


def noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12)


def arrow_table(spec: TableSpec, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def frame(spark: SparkSession, spec: TableSpec, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the declared schema. Omitted columns default to null."""
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def append_rows(root: Path, spec: TableSpec, rows: Sequence[dict]) -> None:
    """Append rows to a table in a data folder as one new Parquet file."""
    table_dir = root / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(spec, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_folder(root: Path, tables: Mapping[TableSpec, Sequence[dict]]) -> str:
    """Write all input tables to a data folder. Omitted tables are written empty."""
    root.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            arrow_table(spec, tables.get(spec, [])), root / f"{spec.name}.parquet"
        )
    return str(root)


def list_data_files(path: str) -> set[str]:
    """List the Parquet part files under ``path``. Spark uses unique file names on every write."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*.parquet")}


def feed_row(feed: Feed, row_id: int, day: date | None, **overrides) -> dict:
    """Build a raw ad table row. ``overrides`` use the common column names."""
    defaults = {
        "row_id": row_id,
        "date": day,
        "campaign": "Sun",
        "ad_group": "A",
        "impressions": 1000,
        "clicks": 10,
        "cost": Decimal(1),
        "conversions": Decimal(1),
        "utm_source": feed.channel,
        "utm_medium": "cpc",
        "utm_campaign": "brand_solar",
        "slot": "mobile",
        "loaded_at": noon(day or june(1)),
    }
    return {
        feed.names.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def ad(day: date | None, **overrides) -> dict:
    """Build a normalized Google ad row."""
    defaults = {
        "date": day,
        "source": GOOGLE.source,
        "campaign": "Sun",
        "ad_group": "A",
        "impressions": 1000,
        "clicks": 10,
        "cost_rub": Decimal(90),
        "conversions": Decimal(1),
        "utm_source": "google",
        "utm_medium": "cpc",
        "utm_campaign": "brand_solar",
    }
    return defaults | overrides


def report_row(feed: Feed, row_id: int, day: object, **overrides) -> dict:
    """Build an unparsed Yandex or Facebook report row. ``overrides`` use the common column names."""
    metrics = {"impressions": "1000", "clicks": "10", "cost": "1.5", "conversions": "1"}
    date_fields = {
        "date": None if day is None else str(day),
        "fetched_at": noon(june(30)),
    }
    return feed_row(feed, row_id, None, **(metrics | date_fields | overrides))


def google_result(day: object, campaign="Sun", ad_group="A", **metrics) -> dict:
    """Build one element of a Google response's ``results`` array."""
    default_metrics = {
        "impressions": "1000",
        "clicks": "10",
        "cost_micros": "1500000",
        "conversions": "1",
    }
    return {
        "campaign": {"name": campaign},
        "ad_group": {"name": ad_group},
        "metrics": default_metrics | metrics,
        "segments": {"date": None if day is None else str(day)},
    }


def google_response(batch_id: int, *results: dict | None) -> dict:
    return {
        "batch_id": batch_id,
        "results": list(results),
        "fetched_at": noon(june(30)),
    }


def order(
    order_id: str | None, day: date | None, amount: int | None = 100, **overrides
) -> dict:
    """Build a solar kit order from paid traffic, received on its order date."""
    defaults = {
        "order_id": order_id,
        "customer_id": "CUST_1",
        "order_date": day,
        "order_amount_rub": None if amount is None else Decimal(amount),
        "product_category": "Solar kits",
        "utm_source": "google",
        "utm_medium": "cpc",
        "utm_campaign": "google_campaign",
        "received_at": noon(day or june(1)),
    }
    return defaults | overrides


def export_lines(*lines: str) -> list[dict]:
    return [
        {"line_id": i, "file_name": "a.csv", "line": line}
        for i, line in enumerate(lines)
    ]
