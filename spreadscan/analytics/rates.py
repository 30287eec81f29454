"""Lookups and currency conversions using cached exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from spreadscan.analytics.spreads import is_opportunity, with_spreads
from spreadscan.functions.prices import finite_or_null, to_krw
from spreadscan.functions.time import utc_date
from spreadscan.market import FALLBACK_USD_KRW, KRW, THRESHOLD_PCT, USD
from spreadscan.operators.asof import asof_join
from spreadscan.workspace import materialize

CURRENCY_PAIR = ("base_currency", "target_currency")


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest row per currency pair by ``fetched_at``, so late-arriving old rates are ignored."""
    latest_rows = rates.groupBy(*CURRENCY_PAIR).agg(
        F.max(struct("fetched_at", "id", "rate")).alias("row")
    )
    return latest_rows.select(*CURRENCY_PAIR, "row.id", "row.rate", "row.fetched_at")


def filter_usd_krw_rates(rates: DataFrame) -> DataFrame:
    return rates.filter((col("base_currency") == USD) & (col("target_currency") == KRW))


def with_asof_rate(
    rows: DataFrame, time_col: str, rates: DataFrame, fallback: float = FALLBACK_USD_KRW
) -> DataFrame:
    """Add ``usd_krw`` and ``rate_id`` from the latest positive rate as of ``time_col``.

    Rates never expire. Rows that precede the first rate get the fallback and a null ``rate_id``.
    """
    rate_versions = (
        filter_usd_krw_rates(rates)
        .filter(col("rate") > 0)
        .select(
            "fetched_at",
            col("id").alias("rate_id"),
            col("rate").cast("double").alias("usd_krw"),
        )
    )
    joined = asof_join(
        rows, time_col, rate_versions, since="fetched_at", tie_break="rate_id"
    )
    return joined.withColumn("usd_krw", coalesce("usd_krw", lit(fallback)))


def ticks_to_krw(ticks: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the as-of exchange rate and ``price_krw`` to every tick."""
    price_krw = to_krw(
        finite_or_null(col("price")), col("currency") == KRW, col("usd_krw")
    )
    return with_asof_rate(ticks, "timestamp", rates).withColumn("price_krw", price_krw)


def compute_spreads_at_cached_rate(matches: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each match's spread using the exchange rate as of its left tick's timestamp."""
    return with_spreads(
        with_asof_rate(matches, "timestamp_left", rates), col("usd_krw")
    )


def compare_with_fixed_rate(
    matches: DataFrame,
    rates: DataFrame,
    fixed_rate: float = FALLBACK_USD_KRW,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Add ``fixed_rate_pct`` to the cached-rate spreads and flag rows where only one rate yields an opportunity."""
    fixed_rate_spreads = with_spreads(matches, fixed_rate).select(
        *matches.columns, col("spread_pct").alias("fixed_rate_pct")
    )
    is_mismatch = is_opportunity(threshold_pct) != is_opportunity(
        threshold_pct, "fixed_rate_pct"
    )
    return compute_spreads_at_cached_rate(fixed_rate_spreads, rates).withColumn(
        "verdict_differs", is_mismatch
    )


def compute_cross_rates(rates: DataFrame) -> DataFrame:
    """Compute the KRW cross rate of every currency reachable through cached rates, for each fetch date.

    ``hops`` is the length of the shortest conversion path and ``krw_per_unit`` is the highest value among
    paths of that length. Uses a breadth-first search from KRW, one hop per iteration, across all dates at once.
    """
    conversions = materialize(
        _build_daily_conversions(rates).filter(col("currency") != KRW), "conversions"
    )
    candidates = conversions.filter(col("into") == KRW).withColumn(
        "value", col("factor")
    )
    visited, hops = None, 1
    while True:
        best_rates = candidates.groupBy("date", "currency").agg(
            lit(hops).alias("hops"), F.max("value").alias("krw_per_unit")
        )
        frontier = materialize(best_rates, "frontier")
        visited = frontier if visited is None else visited.unionByName(frontier)
        if frontier.isEmpty():
            return visited
        hops += 1
        candidates = (
            conversions.join(
                frontier.withColumnRenamed("currency", "into"), ["date", "into"]
            )
            .join(visited, ["date", "currency"], "left_anti")
            .withColumn("value", col("factor") * col("krw_per_unit"))
        )


def _build_daily_conversions(rates: DataFrame) -> DataFrame:
    """Forward-fill each currency pair's latest rate to every fetch date, in both directions."""
    valid_rates = rates.filter(
        (col("rate") > 0) & (col("base_currency") != col("target_currency"))
    )
    dated_rates = valid_rates.withColumn("fetched_on", utc_date("fetched_at"))
    last_date = dated_rates.agg(F.max("fetched_on")).first()[0]
    closing_rates = dated_rates.groupBy(*CURRENCY_PAIR, "fetched_on").agg(
        max_by(col("rate").cast("double"), struct("fetched_at", "id")).alias("rate")
    )
    next_fetch_date = lead("fetched_on").over(
        Window.partitionBy(*CURRENCY_PAIR).orderBy("fetched_on")
    )
    daily_rates = (
        closing_rates.withColumn(
            "valid_through", coalesce(date_sub(next_fetch_date, 1), lit(last_date))
        )
        .withColumn("date", explode(sequence("fetched_on", "valid_through")))
        .join(
            dated_rates.select(col("fetched_on").alias("date")).distinct(),
            "date",
            "left_semi",
        )
    )
    base = col("base_currency")
    target = col("target_currency")
    rate = col("rate")
    directions = [
        struct(
            from_currency.alias("currency"),
            to_currency.alias("into"),
            factor.alias("factor"),
        )
        for from_currency, to_currency, factor in (
            (base, target, rate),
            (target, base, 1 / rate),
        )
    ]
    return daily_rates.select("date", inline(array(*directions)))
