"""Rebuild the tick, opportunity and daily tables from raw frames."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spreadscan.analytics.feeds import get_latest_prices, price_changes
from spreadscan.analytics.opportunities import daily_stats
from spreadscan.analytics.spreads import PAIR, detect_spreads, get_exchange_pairs
from spreadscan.functions.time import add_seconds, utc_date
from spreadscan.jobs.opportunities import replace_opportunities
from spreadscan.market import TOLERANCE_SECONDS
from spreadscan.session import run_together
from spreadscan.sinks.catalog import DAILY_STATS, OPPORTUNITIES, REJECTED_FRAMES, TICKS
from spreadscan.sinks.table import Table, TableSpec
from spreadscan.sources.frames import (
    extract_rejected_frames,
    extract_frame_ticks,
    parse_frames,
    drop_valid_payloads,
)
from spreadscan.workspace import Folder, materialize, scratch_scope

log = logging.getLogger(__name__)

# The exchange pairs that the opportunity table was built with.
MATCHED_PAIRS = TableSpec(
    "matched_pairs", "exchange_left string, exchange_right string"
)

_LAST_STAGE = "daily_stats"


@scratch_scope()
def backfill(frames: DataFrame, output: str, resume: bool = True) -> DataFrame:
    """Overwrite the ticks for the dates in ``frames``, update the downstream tables, and return the daily table.

    Stored ticks from other dates provide each market's previous price and the left and right sides of the
    pairs. Matches can cross midnight, so adjacent dates are rematched too, and all dates if the pairs have
    changed. Ticks from other dates are not modified: if a date's last prices change, backfill the next date too.

    Each stage reads the table written by the previous stage and writes a completion marker. If the
    previous run was interrupted, this one resumes after its last completed stage; disable ``resume`` if
    the frames have changed since.
    """
    spark = frames.sparkSession
    checkpoint_dir = _resolve_checkpoint_folder(spark, output, resume)
    ticks_table, daily_table, pairs_table = (
        spec.at(spark, output) for spec in (TICKS, DAILY_STATS, MATCHED_PAIRS)
    )
    dates = set(
        map(
            str,
            ticks_table.partitions_of(
                frames.select(utc_date("received_at").alias("date"))
            ),
        )
    )
    if not (checkpoint_dir / "ticks").exists():
        _rebuild_ticks(frames, ticks_table, dates, output)
        (checkpoint_dir / "ticks").create()

    pairs = materialize(get_exchange_pairs(ticks_table.read()).select(*PAIR), "pairs")
    pairs_unchanged = (
        pairs.union(pairs_table.read())
        .groupBy(*PAIR)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
    dates |= (
        _get_adjacent_dates(dates, ticks_table)
        if pairs_unchanged
        else ticks_table.partitions()
    )
    if not (checkpoint_dir / "opportunities").exists():
        replace_opportunities(
            _compute_spreads_for_dates(ticks_table, dates, pairs), dates, output
        )
        (checkpoint_dir / "opportunities").create()

    stats = daily_stats(OPPORTUNITIES.at(spark, output).read(dates)).withColumn(
        "id", lit(None).cast("long")
    )
    daily_table.replace_partitions(stats, covering=dates)
    pairs_table.replace(pairs)
    (checkpoint_dir / _LAST_STAGE).create()
    log.info("rebuilt %d dates", len(dates))
    return daily_table.read()


def _resolve_checkpoint_folder(
    spark: SparkSession, output: str, resume: bool
) -> Folder:
    runs_dir = Folder(spark, output) / "checkpoints" / "backfill"
    previous_run = runs_dir.last_numbered()
    if (
        resume
        and previous_run is not None
        and not (previous_run / _LAST_STAGE).exists()
    ):
        return previous_run
    return runs_dir.next_numbered().create()


def _rebuild_ticks(
    frames: DataFrame, table: Table, dates: set[str], output: str
) -> None:
    spark = frames.sparkSession
    table.recover()
    parsed = materialize(drop_valid_payloads(parse_frames(frames)), "frames")
    ticks = extract_frame_ticks(parsed).withColumn("date", utc_date("timestamp"))
    if other_dates := table.partitions() - dates:
        min_seq, max_seq = ticks.agg(F.min("seq"), F.max("seq")).first()
        stored = table.read(other_dates).drop("date")
        seq = col("seq")
        for context_ticks in (
            get_latest_prices(stored.filter(seq < min_seq)),
            stored.filter(seq.between(min_seq, max_seq)),
        ):
            ticks = ticks.unionByName(context_ticks, allowMissingColumns=True)
    changes = price_changes(ticks).filter(col("date").isNotNull())
    run_together(
        spark,
        lambda: table.replace_partitions(changes, covering=dates),
        lambda: REJECTED_FRAMES.at(spark, output).append_missing(
            extract_rejected_frames(parsed)
        ),
    )


def _get_adjacent_dates(dates: Collection[str], table: Table) -> set[str]:
    """Return the table's partition dates that are one day before or after any of ``dates``."""
    adjacent_ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in dates
        for offset in (-1, 1)
    }
    return {
        day
        for day in table.partitions()
        if date.fromisoformat(day).toordinal() in adjacent_ordinals
    }


def _compute_spreads_for_dates(
    ticks_table: Table, dates: set[str], pairs: DataFrame
) -> DataFrame:
    """Compute spreads for the left-side ticks on ``dates``, including matches that cross midnight."""
    days = list(map(date.fromisoformat, dates))
    lower_in_dates, in_dates, upper_in_dates = (
        utc_date(add_seconds("timestamp", sign * TOLERANCE_SECONDS)).isin(days)
        for sign in (-1, 0, 1)
    )
    return detect_spreads(
        ticks_table.read(dates | _get_adjacent_dates(dates, ticks_table)).filter(
            lower_in_dates | upper_in_dates
        ),
        pairs=pairs,
    ).filter(in_dates)
