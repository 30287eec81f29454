"""Build, validate and aggregate the rows of the opportunity table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    rank,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from spreadscan.analytics.spreads import is_opportunity
from spreadscan.functions.decimals import exact_mean, fits_decimal
from spreadscan.functions.time import HOUR, local_date, period_index, utc_date
from spreadscan.market import THRESHOLD_PCT
from spreadscan.sources.schemas import MAX_NAME_LENGTH

ROUTE = ("buy_exchange", "sell_exchange")
SYMBOL_AND_ROUTE = ("symbol", *ROUTE)

# Precision and scale of the table's decimal columns.
_DECIMAL_TYPES = {
    "buy_price_krw": (20, 2),
    "sell_price_krw": (20, 2),
    "spread_krw": (20, 2),
    "spread_pct": (8, 4),
    "exchange_rate": (15, 6),
}


def build_opportunity_candidates(
    spreads: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Return unrounded opportunities with buy and sell sides and absolute spreads.

    ``reason`` holds the first violation of the table schema, or null if the row is valid.
    """
    candidates = spreads.filter(is_opportunity(threshold_pct)).select(
        "seq_left",
        "seq_right",
        "symbol",
        "buy_exchange",
        least("price_left_krw", "price_right_krw").alias("buy_price_krw"),
        "sell_exchange",
        greatest("price_left_krw", "price_right_krw").alias("sell_price_krw"),
        F.abs("spread_krw").alias("spread_krw"),
        F.abs("spread_pct").alias("spread_pct"),
        col("usd_krw").alias("exchange_rate"),
        col("timestamp").alias("detected_at"),
    )
    violations = [
        *[when(col(name).isNull(), f"{name}_missing") for name in candidates.columns],
        *[
            when(length(name) > MAX_NAME_LENGTH, f"{name}_too_long")
            for name in SYMBOL_AND_ROUTE
        ],
        *[
            when(~fits_decimal(col(name), *precision_scale), f"{name}_overflow")
            for name, precision_scale in _DECIMAL_TYPES.items()
        ],
    ]
    return candidates.withColumn("reason", coalesce(*violations))


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Keep valid candidates, cast them to the storage types (rounding half away from zero) and add ``date``."""
    decimal_cols = {
        name: col(name).cast(DecimalType(*precision_scale))
        for name, precision_scale in _DECIMAL_TYPES.items()
    }
    valid_candidates = candidates.filter(col("reason").isNull()).drop("reason")
    return valid_candidates.withColumns(
        {**decimal_cols, "date": utc_date("detected_at")}
    )


def filter_invalid_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.filter(col("reason").isNotNull())


def daily_stats(opportunities: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute the count, min, max and exact mean of the stored spread per symbol and day. Supports streaming."""
    return opportunities.groupBy(
        "symbol", local_date("detected_at", zone).alias("date")
    ).agg(
        exact_mean(
            F.sum(col("spread_pct").cast("decimal(18,4)")), F.count("*"), 8, 4
        ).alias("avg_spread_pct"),
        F.max("spread_pct").alias("max_spread_pct"),
        F.min("spread_pct").alias("min_spread_pct"),
        F.count("*").cast("int").alias("opportunity_count"),
    )


def recent_opportunities(opportunities: DataFrame, count: int = 10) -> DataFrame:
    """Return each symbol's latest opportunities, deduplicated on all columns but ``id`` and counted in ``copies``."""
    deduplicated = opportunities.groupBy(*opportunities.drop("id").columns).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    # Spark applies the row_number limit in each task before the shuffle, which avoids skew on hot symbols.
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(desc("detected_at"), desc("id"))
    )
    ranked = deduplicated.select(
        "symbol",
        row_number.alias("place"),
        "id",
        *ROUTE,
        "spread_krw",
        "spread_pct",
        "detected_at",
        "copies",
    )
    return ranked.filter(col("place") <= count)


def summarize_routes(opportunities: DataFrame) -> DataFrame:
    """Aggregate by symbol, route and UTC hour of day, with all subtotals. Rolled-up dimensions are null."""
    hour_of_day = (
        pmod(period_index("detected_at", HOUR), lit(24))
        .cast("int")
        .alias("hour_of_day")
    )
    partial_aggregates = _compute_partial_aggregates(
        opportunities, *SYMBOL_AND_ROUTE, hour_of_day
    )
    grouping_sets = [[]]
    for dimension in (["symbol"], list(ROUTE), ["hour_of_day"]):
        grouping_sets += [grouping_set + dimension for grouping_set in grouping_sets]
    return partial_aggregates.groupingSets(
        grouping_sets, *SYMBOL_AND_ROUTE, "hour_of_day"
    ).agg(
        F.sum("rows").alias("opportunity_count"),
        count_distinct("date").alias("active_days"),
        _pooled_mean().alias("avg_spread_pct"),
        F.max("highest").alias("max_spread_pct"),
    )


def compute_rolling_weekly_stats(opportunities: DataFrame, days: int = 7) -> DataFrame:
    """Compute trailing-week statistics per symbol and date. ``place`` ranks each date's symbols by ``week_count``."""
    last_date = opportunities.agg(utc_date(F.max("detected_at"))).first()[0]
    window_end_dates = sequence("day", least(date_add("day", days - 1), lit(last_date)))
    weekly_stats = (
        _compute_partial_aggregates(opportunities, "symbol")
        .withColumnRenamed("date", "day")
        .withColumn("date", explode(window_end_dates))
        .groupBy("symbol", "date")
        .agg(
            F.sum(when(col("day") == col("date"), col("rows")).otherwise(0)).alias(
                "day_count"
            ),
            F.sum("rows").alias("week_count"),
            _pooled_mean().alias("week_avg_pct"),
            F.max("highest").alias("week_max_pct"),
        )
    )
    return weekly_stats.withColumn(
        "place", rank().over(Window.partitionBy("date").orderBy(desc("week_count")))
    )


def _compute_partial_aggregates(
    opportunities: DataFrame, *keys: Column | str
) -> DataFrame:
    """Pre-aggregate by key and UTC date so that later steps fan out mergeable aggregates instead of raw rows."""
    return opportunities.groupBy(*keys, utc_date("detected_at").alias("date")).agg(
        F.count("*").alias("rows"),
        F.sum("spread_pct").alias("total"),
        F.max("spread_pct").alias("highest"),
    )


def _pooled_mean() -> Column:
    return F.sum("total").cast("double") / F.sum("rows")
