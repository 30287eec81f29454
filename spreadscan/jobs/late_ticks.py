"""Correct the spread table for late-arriving ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from spreadscan.analytics.spreads import (
    recompute_affected_spreads,
    standard_spreads,
    filter_valid_ticks,
)
from spreadscan.functions.time import seconds_between, utc_date
from spreadscan.operators.ordered import highest, with_running_aggregates
from spreadscan.sinks.catalog import BY_DATE
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.workspace import materialize

SPREADS = TableSpec(
    "spread_history",
    f"seq_left bigint, seq_right bigint, {schemas.SPREAD_SCHEMA}, date date",
    ("seq_left", "exchange_right"),
    BY_DATE,
)

_REMATCH_SECONDS = 15


def with_late_flag(ticks: DataFrame, allowed_seconds: int = 10) -> DataFrame:
    """Return valid ticks with ``is_late``, true if a previously received tick is over ``allowed_seconds`` newer."""
    with_max_ts = with_running_aggregates(
        filter_valid_ticks(ticks), [], col("seq"), {"clock": highest(col("timestamp"))}
    )
    is_late = (seconds_between("timestamp", "clock") > allowed_seconds).eqNullSafe(True)
    return with_max_ts.select(*ticks.columns, is_late.alias("is_late"))


def write_spread_history(ticks: DataFrame, output: str) -> None:
    """Compute spreads from ``ticks`` and overwrite their date partitions in the spread table."""
    spreads = standard_spreads(ticks).withColumn("date", utc_date("timestamp"))
    SPREADS.at(ticks.sparkSession, output).replace_partitions(spreads)


def merge_late_ticks(ticks: DataFrame, late_ticks: DataFrame, output: str) -> DataFrame:
    """Upsert spread corrections for ``late_ticks``, a subset of ``ticks``, and return the corrections.

    A late tick can have its own match (``inserted``), match a previously unmatched tick (``inserted``) or
    be closer in time than the stored match, ``old_seq_right`` (``updated``). It never deletes a match.
    Only time windows around late ticks are recomputed, and only changed date partitions are rewritten.
    """
    table = SPREADS.at(ticks.sparkSession, output)
    table.recover()
    rematched = recompute_affected_spreads(
        ticks, late_ticks, _REMATCH_SECONDS
    ).withColumn("date", utc_date("timestamp"))
    current = materialize(rematched.select(table.columns), "rematched")
    existing = table.read(table.partitions_of(current)).select(
        *SPREADS.key, col("seq_right").alias("old_seq_right")
    )
    corrections = materialize(
        current.join(existing, list(SPREADS.key), "left")
        .filter(~col("seq_right").eqNullSafe(col("old_seq_right")))
        .withColumn(
            "action",
            when(col("old_seq_right").isNull(), "inserted").otherwise("updated"),
        ),
        "corrections",
    )
    table.merge(corrections)
    return corrections
