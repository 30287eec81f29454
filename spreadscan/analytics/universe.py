"""Select the symbol universe from the exchanges' listings and track how it changes.

The input is ``parse_listings`` output. A run has at most one response per exchange, so set operations
use arrays within a single row and runs can be processed in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from spreadscan.functions.columns import unpivot_values
from spreadscan.functions.time import utc_date
from spreadscan.market import (
    BINANCE,
    BITHUMB,
    EXCHANGES,
    KRW_MARKET_PREFIX,
    UNIVERSE_LIMIT,
    UPBIT,
    USDT_STREAM_SUFFIX,
)
from spreadscan.operators.asof import asof_join
from spreadscan.operators.ordered import latest, total, with_running_aggregates
from spreadscan.operators.sizing import with_join_hint
from spreadscan.workspace import materialize


def extract_listed_symbols(listings: DataFrame) -> DataFrame:
    """Return one row per lookup and tradable symbol."""
    return listings.select(
        "run_id", "exchange", explode("symbols").alias("symbol"), "fetched_at"
    )


def build_lookup_runs(listings: DataFrame, limit: int = UNIVERSE_LIMIT) -> DataFrame:
    """Return one row per run with ``started_at``, a symbol array per exchange, ``common`` and ``universe``.

    ``common`` holds the sorted symbols listed on both upbit and binance, or null if either lookup failed.
    ``universe`` holds the first ``limit`` of them. Bithumb does not affect the selection.
    """
    exchange_cols = [
        F.max(when(col("exchange") == name, col("symbols"))).alias(name)
        for name in EXCHANGES
    ]
    return (
        listings.groupBy("run_id")
        .agg(F.max("fetched_at").alias("started_at"), *exchange_cols)
        .withColumn("common", sort_array(array_intersect(UPBIT, BINANCE)))
        .withColumn("universe", F.slice("common", 1, limit))
    )


def common_symbols(runs: DataFrame) -> DataFrame:
    """Return each run's common symbols, with flags for being in the universe and listed on bithumb."""
    symbols = runs.select(
        "run_id", BITHUMB, size("universe").alias("cut"), posexplode("common")
    )
    return symbols.select(
        "run_id",
        col("col").alias("symbol"),
        (col("pos") + 1).alias("sort_position"),
        (col("pos") < col("cut")).alias("in_universe"),
        array_contains(BITHUMB, col("col")).alias("on_bithumb"),
    )


def compute_universe_stats(runs: DataFrame) -> DataFrame:
    """Return the sizes of each run's listings, intersections and universe; null where a lookup failed."""
    symbol_sets = {
        "upbit_symbols": UPBIT,
        "binance_symbols": BINANCE,
        "bithumb_symbols": BITHUMB,
        "common_symbols": "common",
        "three_way_symbols": array_intersect("common", BITHUMB),
        "universe_size": "universe",
    }
    return runs.select(
        "run_id",
        *[
            array_size(symbols).cast("long").alias(name)
            for name, symbols in symbol_sets.items()
        ]
    )


def market_code(exchange: Column, symbol: Column) -> Column:
    """Return the exchange-specific code used to subscribe to a symbol's ticker."""
    usdt_stream = concat(lower(symbol), lit(USDT_STREAM_SUFFIX))
    return when(exchange == BINANCE, usdt_stream).otherwise(
        concat(lit(KRW_MARKET_PREFIX), symbol)
    )


def subscriptions(runs: DataFrame) -> DataFrame:
    """Return each feed's subscriptions per run, with the ``market_code``.

    Upbit and binance subscribe to the whole universe. Bithumb subscribes to the subset that it lists,
    or to the whole universe if its lookup failed.
    """
    universe = col("universe")
    targets = {
        BINANCE: universe,
        UPBIT: universe,
        BITHUMB: coalesce(array_intersect(universe, BITHUMB), universe),
    }
    return (
        runs.select("run_id", unpivot_values(targets, "exchange", "symbols"))
        .select("run_id", "exchange", explode("symbols").alias("symbol"))
        .withColumn("market_code", market_code(col("exchange"), col("symbol")))
    )


def get_current_subscriptions(runs: DataFrame) -> DataFrame:
    """Return the subscriptions of the latest run with a non-empty universe: at most one universe per exchange."""
    return subscriptions(
        runs.filter(array_size("universe") > 0).orderBy(desc("run_id")).limit(1)
    )


def ticks_in_universe(ticks: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the ticks whose market was subscribed in the run active at their timestamp, and add that ``run_id``."""
    valid_runs = _filter_runs_with_universe(runs)
    ticks_with_run = _with_asof_run(ticks, valid_runs)
    subscribed = ticks_with_run.join(
        with_join_hint(subscriptions(valid_runs)),
        ["run_id", "exchange", "symbol"],
        "left_semi",
    )
    return subscribed.select(*ticks.columns, "run_id")


def compute_universe_coverage(opportunities: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate opportunities by date and the symbol's ``standing`` in the active run, to show what the limit excludes.

    The standing is ``in_universe``, ``cut`` (excluded by the limit), ``not_common`` (not on both upbit
    and binance), or ``no_run`` (before the first valid run).
    """
    valid_runs = _filter_runs_with_universe(runs)
    per_symbol = (
        _with_asof_run(opportunities, valid_runs)
        .groupBy("run_id", "symbol", utc_date("timestamp").alias("date"))
        .agg(count("*").alias("rows"), F.sum(F.abs("spread_pct")).alias("total_pct"))
    )
    standing = (
        when(col("run_id").isNull(), "no_run")
        .when(col("in_universe"), "in_universe")
        .when(~col("in_universe"), "cut")
        .otherwise("not_common")
    )
    return (
        per_symbol.join(
            with_join_hint(common_symbols(valid_runs)), ["run_id", "symbol"], "left"
        )
        .groupBy("date", standing.alias("standing"))
        .agg(
            count_distinct("symbol").alias("symbols"),
            F.sum("rows").alias("opportunities"),
            (F.sum("total_pct") / F.sum("rows")).alias("avg_abs_pct"),
        )
    )


def _filter_runs_with_universe(runs: DataFrame) -> DataFrame:
    """Return the runs that have a universe, materialized so that the listings are parsed only once."""
    return materialize(
        runs.filter(col("common").isNotNull()).drop(UPBIT, BINANCE), "runs"
    )


def _with_asof_run(rows: DataFrame, valid_runs: DataFrame) -> DataFrame:
    return asof_join(
        rows,
        "timestamp",
        valid_runs.select("run_id", "started_at"),
        "started_at",
        "run_id",
    )


def detect_universe_changes(runs: DataFrame) -> DataFrame:
    """Return the symbols that ``entered`` or ``left`` the universe since the previous valid run.

    The cause is ``cut`` if the symbol was on both exchanges in both runs and only its sort position
    crossed the limit, otherwise ``listing``.
    """
    valid_runs = _filter_runs_with_universe(runs).select("run_id", "common", "universe")
    with_previous = with_running_aggregates(
        valid_runs, [], col("run_id"), {"previous": latest(struct(*valid_runs.columns))}
    )
    movements = {
        "entered": array_except("universe", "previous.universe"),
        "left": array_except("previous.universe", "universe"),
    }
    changes = with_previous.select(
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        array_intersect("common", "previous.common").alias("still_common"),
        unpivot_values(movements, "movement", "symbols"),
    ).withColumn("symbol", explode("symbols"))
    cause = when(array_contains("still_common", col("symbol")), "cut").otherwise(
        "listing"
    )
    return changes.select(
        "run_id", "previous_run_id", "symbol", "movement", cause.alias("cause")
    )


def filter_valid_lookups(listings: DataFrame) -> DataFrame:
    """Keep lookups with at least one symbol. An outage or an empty response does not imply a delisting."""
    return listings.filter(array_size("symbols") > 0)


def build_listing_periods(lookups: DataFrame) -> DataFrame:
    """Return one row per series of consecutive valid lookups that list a symbol; ``lookups`` is read repeatedly.

    ``valid_to`` is the time of the first lookup without the symbol, or null while it is still listed. Only
    the differences between consecutive lookups are exploded into rows.
    """
    running_aggs = {
        "previous": latest(struct("run_id", "symbols")),
        "number": total(lit(1)),
    }
    numbered = with_running_aggregates(
        lookups, ["exchange"], col("run_id"), running_aggs
    )
    previous_symbols = coalesce("previous.symbols", array())
    differences = {
        True: array_except("symbols", previous_symbols),
        False: array_except(previous_symbols, "symbols"),
    }
    lookup_info = struct(
        "run_id",
        "fetched_at",
        "number",
        col("previous.run_id").alias("previous_run_id"),
    )
    events = numbered.select(
        "exchange",
        lookup_info.alias("start"),
        unpivot_values(differences, "listed", "symbols"),
    )
    periods = (
        events.select("exchange", explode("symbols").alias("symbol"), "start", "listed")
        .withColumn(
            "end",
            lead("start").over(
                Window.partitionBy("exchange", "symbol").orderBy("start.run_id")
            ),
        )
        .filter("listed")
    )
    lookup_stats = lookups.groupBy("exchange").agg(
        count("*").alias("all_lookups"), F.max("run_id").alias("newest_run_id")
    )
    return periods.join(lookup_stats, "exchange").select(
        "exchange",
        "symbol",
        col("start.run_id").alias("first_run_id"),
        col("start.fetched_at").alias("valid_from"),
        col("end.fetched_at").alias("valid_to"),
        (coalesce("end.number", "all_lookups") - col("start.number")).alias("lookups"),
        coalesce("end.previous_run_id", "newest_run_id").alias("last_run_id"),
    )
