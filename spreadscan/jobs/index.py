"""Maintain a copy of the opportunity table, partitioned and sorted for lookups by symbol and time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadscan.functions.time import utc_date
from spreadscan.sinks.catalog import BY_DATE, BY_SYMBOL_AND_TIME
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.workspace import scratch_scope

OPPORTUNITY_INDEX = TableSpec(
    "opportunity_index",
    f"id bigint, {schemas.OPPORTUNITY_SCHEMA}, date date",
    ("id",),
    BY_DATE,
    sort_by=(*BY_SYMBOL_AND_TIME, "id"),
    sort_across_files=True,
)


def index_opportunities(opportunities: DataFrame, output: str) -> DataFrame:
    """Insert missing rows into the index table and return it. Only partitions with new rows are rewritten."""
    table = OPPORTUNITY_INDEX.at(opportunities.sparkSession, output)
    table.recover()
    df = opportunities.withColumn("date", utc_date("detected_at"))
    with scratch_scope():
        table.merge(
            df
            if table.is_new()
            else df.join(table.read(table.partitions_of(df)), "id", "left_anti")
        )
    return table.read()


def lookup_opportunities(
    spark: SparkSession, output: str, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a symbol's rows in ``[start, end)``, ordered by time and id. Reads only the partitions in that range."""
    table = OPPORTUNITY_INDEX.at(spark, output)
    first_date, last_date = (
        ts.astimezone(UTC).date().isoformat()
        for ts in (start, end - timedelta.resolution)
    )
    df = table.read(
        [day for day in table.partitions() if first_date <= day <= last_date]
    )
    in_range = (col("detected_at") >= start) & (col("detected_at") < end)
    return df.filter((col("symbol") == symbol) & in_range).orderBy("detected_at", "id")
