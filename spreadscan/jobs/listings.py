"""Maintain the subscription and listing history tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from spreadscan.analytics.universe import (
    build_listing_periods,
    build_lookup_runs,
    filter_valid_lookups,
    subscriptions,
)
from spreadscan.market import EXCHANGES, UNIVERSE_LIMIT
from spreadscan.session import run_together
from spreadscan.sinks.table import TableSpec
from spreadscan.sources.listings import parse_listings
from spreadscan.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SUBSCRIPTIONS = TableSpec(
    "subscriptions", "run_id bigint, exchange string, symbol string, market_code string"
)
FAILED_LOOKUPS = TableSpec("reports/failed_lookups", "run_id bigint, exchange string")
LISTING_HISTORY = TableSpec(
    "listing_history",
    "exchange string, symbol string, first_run_id bigint, valid_from timestamp, valid_to timestamp, "
    "lookups bigint, last_run_id bigint",
    key=("exchange", "symbol", "first_run_id"),
    partition_by=("exchange",),
)


@scratch_scope()
def publish_subscriptions(
    snapshots: DataFrame, output: str, limit: int = UNIVERSE_LIMIT
) -> DataFrame:
    """Overwrite the subscription table shared by all feeds and return it.

    Failed or missing lookups are written to a report and don't fail the job.
    """
    spark = snapshots.sparkSession
    runs = materialize(build_lookup_runs(parse_listings(snapshots), limit), "runs")
    failed_exchanges = array_compact(
        array(*[when(col(name).isNull(), name) for name in EXCHANGES])
    )
    table = SUBSCRIPTIONS.at(spark, output)
    failures_table = FAILED_LOOKUPS.at(spark, output)

    def report_failures() -> None:
        failures_table.replace(
            runs.select("run_id", explode(failed_exchanges).alias("exchange"))
        )
        log.info(
            "%d lookups failed; see %s",
            failures_table.read().count(),
            failures_table.folder.path,
        )

    run_together(spark, lambda: table.replace(subscriptions(runs)), report_failures)
    return table.read()


def read_latest_subscriptions(spark: SparkSession, output: str) -> DataFrame | None:
    """Return the latest run's rows from the shared subscription table, or None if nothing was published."""
    published = SUBSCRIPTIONS.at(spark, output).read()
    latest_run_id = published.agg(F.max("run_id")).first()[0]
    return (
        None
        if latest_run_id is None
        else published.filter(col("run_id") == latest_run_id)
    )


@scratch_scope()
def update_listing_history(snapshots: DataFrame, output: str) -> DataFrame:
    """Merge unprocessed runs into the history of when each symbol was tradable (SCD Type 2) and return it.

    Merging runs incrementally, in order, produces the same table as a full refresh.
    """
    table = LISTING_HISTORY.at(snapshots.sparkSession, output)
    table.recover()
    history = table.read()
    watermarks = history.groupBy("exchange").agg(
        F.max("last_run_id").alias("merged_through")
    )
    unprocessed = snapshots.join(watermarks, "exchange", "left").filter(
        "merged_through IS NULL OR run_id > merged_through"
    )
    lookups = materialize(filter_valid_lookups(parse_listings(unprocessed)), "lookups")
    periods = build_listing_periods(lookups)
    table.merge(
        periods if table.is_new() else _merge_listing_history(history, periods, lookups)
    )
    return table.read()


def _merge_listing_history(
    history: DataFrame, periods: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Extend each open period if the exchange's first new lookup lists its symbol, else close it at that lookup."""
    first_lookups = lookups.groupBy("exchange").agg(
        F.min(struct("run_id", "fetched_at")).alias("resumed")
    )
    open_periods = history.filter(col("valid_to").isNull()).join(
        first_lookups, "exchange"
    )
    old = open_periods.withColumn("joint", col("resumed.run_id")).alias("old")
    new = periods.withColumn("joint", col("first_run_id")).alias("new")
    return old.join(new, ["exchange", "symbol", "joint"], "full").select(
        "exchange",
        "symbol",
        coalesce("old.first_run_id", "new.first_run_id").alias("first_run_id"),
        coalesce("old.valid_from", "new.valid_from").alias("valid_from"),
        nvl2("new.lookups", "new.valid_to", "old.resumed.fetched_at").alias("valid_to"),
        (zeroifnull("old.lookups") + zeroifnull("new.lookups")).alias("lookups"),
        coalesce("new.last_run_id", "old.last_run_id").alias("last_run_id"),
    )
