"""Analytics for the KRW premium: how much more a coin costs on a KRW exchange than on the USDT exchange."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zip_with,
)

from spreadscan.analytics.rates import with_asof_rate
from spreadscan.analytics.series import closes, last_by_time, forward_fill_quotes
from spreadscan.analytics.spreads import filter_valid_ticks
from spreadscan.functions.prices import percent_above, tick_price_krw
from spreadscan.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from spreadscan.market import BINANCE, FALLBACK_USD_KRW, KRW, THRESHOLD_PCT, UPBIT, USDT
from spreadscan.operators.blocks import (
    BLOCK_COL,
    is_primary_block,
    with_overlapping_blocks,
)
from spreadscan.operators.ordered import latest, with_running_aggregates
from spreadscan.workspace import materialize

BUCKET_SECONDS = 10
MAX_PLAUSIBLE_PCT = 20


def premium_series(ticks: DataFrame, usd_krw: float = FALLBACK_USD_KRW) -> DataFrame:
    """Compute ``premium_pct`` of Upbit over Binance per symbol and ten-second bucket in which both traded.

    Premiums beyond 20 percent are dropped as outliers caused by bad ticks or by two assets sharing a symbol.
    """
    exchange = col("exchange")
    upbit_price, binance_price = (
        last_by_time(tick_price_krw(usd_krw), exchange == name)
        for name in (UPBIT, BINANCE)
    )
    return (
        filter_valid_ticks(ticks)
        .filter(exchange.isin(UPBIT, BINANCE))
        .groupBy(
            period_start("timestamp", BUCKET_SECONDS).alias("bucket_start"), "symbol"
        )
        .agg(percent_above(upbit_price, binance_price).alias("premium_pct"))
        .filter(F.abs("premium_pct") <= MAX_PLAUSIBLE_PCT)
        .select("symbol", "bucket_start", "premium_pct")
    )


def compute_premium_index(ticks: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare the USD/KRW rate implied by coin prices with the official rate, per KRW exchange and minute.

    The implied rate is the median across symbols, so it is robust to a few mispriced coins.
    """
    is_binance = col("exchange") == BINANCE
    minute_closes = closes(
        ticks.filter(col("currency") == when(is_binance, USDT).otherwise(KRW)), MINUTE
    )
    usdt_close = F.max(when(is_binance, col("close"))).over(
        Window.partitionBy("bucket_start", "symbol")
    )
    implied_rates = (
        minute_closes.withColumn("ratio", col("close") / usdt_close)
        .filter(~is_binance & col("ratio").isNotNull())
        .groupBy(col("bucket_start").alias("minute_start"), "exchange")
        .agg(count("*").alias("symbols"), median("ratio").alias("implied_rate"))
    )
    return with_asof_rate(implied_rates, "minute_start", rates).select(
        "exchange",
        "minute_start",
        "symbols",
        "implied_rate",
        col("usd_krw").alias("official_rate"),
        ((col("implied_rate") / col("usd_krw") - 1) * 100).alias("premium_pct"),
    )


def compute_time_weighted_premium(
    ticks: DataFrame,
    max_age_seconds: int = 30,
    threshold_pct: float = THRESHOLD_PCT,
    usd_krw: float = FALLBACK_USD_KRW,
) -> DataFrame:
    """Compute the time-weighted mean premium, time covered and time at or beyond the threshold per symbol and day.

    Feeds only send changes, so a per-tick mean overweights busy periods. Instead, each premium is valid
    until the next tick, or until either of its prices is ``max_age_seconds`` old.
    """
    filled_quotes = forward_fill_quotes(
        ticks, (UPBIT, BINANCE), max_age_seconds, usd_krw
    )
    upbit_quote = col("quotes")[UPBIT]
    binance_quote = col("quotes")[BINANCE]
    # Clip each interval to its hourly block to avoid double counting lookback rows and to split at midnight.
    hour_start = col(BLOCK_COL) * (HOUR * MICROS_PER_SECOND)
    next_tick_time = unix_micros(
        lead("timestamp").over(
            Window.partitionBy(BLOCK_COL, "symbol").orderBy("timestamp")
        )
    )
    expiry = (
        unix_micros(least(upbit_quote["timestamp"], binance_quote["timestamp"]))
        + max_age_seconds * MICROS_PER_SECOND
    )
    start = greatest(unix_micros("timestamp"), hour_start)
    end = least(next_tick_time, expiry, hour_start + HOUR * MICROS_PER_SECOND)
    intervals = filled_quotes.select(
        "symbol",
        utc_date(timestamp_micros(hour_start)).alias("date"),
        percent_above(upbit_quote["price_krw"], binance_quote["price_krw"]).alias(
            "pct"
        ),
        (end - start).alias("length"),
    )
    pct, duration = col("pct"), col("length")
    return (
        intervals.filter(pct.isNotNull() & (duration > 0))
        .groupBy("symbol", "date")
        .agg(
            (F.sum(duration) / MICROS_PER_SECOND).alias("covered_seconds"),
            (
                F.sum(when(F.abs(pct) >= threshold_pct, duration).otherwise(0))
                / MICROS_PER_SECOND
            ).alias("open_seconds"),
            (F.sum(pct * duration) / F.sum(duration)).alias("avg_pct"),
        )
    )


def fit_mean_reversion(premiums: DataFrame, min_observations: int = 10) -> DataFrame:
    """Fit the AR(1) model ``next premium = intercept + slope * premium`` per symbol of a ``premium_series``.

    ``long_run_pct`` and ``half_life_seconds`` are null unless the fit is mean-reverting.
    """
    window = Window.partitionBy(BLOCK_COL, "symbol").orderBy("bucket_start")
    is_consecutive = (
        seconds_between(lag("bucket_start").over(window), "bucket_start")
        == BUCKET_SECONDS
    )
    lagged_premiums = (
        with_overlapping_blocks(premiums, "bucket_start", DAY, look_back=BUCKET_SECONDS)
        .withColumn("before", when(is_consecutive, lag("premium_pct").over(window)))
        .filter(is_primary_block("bucket_start", DAY) & col("before").isNotNull())
    )
    fits = lagged_premiums.groupBy("symbol").agg(
        count("*").alias("observations"),
        regr_slope("premium_pct", "before").alias("slope"),
        regr_intercept("premium_pct", "before").alias("intercept"),
        (F.min("before") < F.max("before")).alias("varies"),
    )
    slope = col("slope")
    is_mean_reverting = (slope > 0) & (slope < 0.999)
    return fits.filter(
        col("varies") & (col("observations") >= min_observations)
    ).select(
        "symbol",
        "observations",
        "slope",
        "intercept",
        when(is_mean_reverting, col("intercept") / (1 - slope)).alias("long_run_pct"),
        when(is_mean_reverting, BUCKET_SECONDS * math.log(0.5) / log(slope)).alias(
            "half_life_seconds"
        ),
    )


def with_smoothed_premium(
    premiums: DataFrame,
    weight: float = 0.2,
    on_threshold_pct: float = THRESHOLD_PCT,
    off_threshold_pct: float = 0.5,
) -> DataFrame:
    """Add the exponential moving average (EMA) ``smoothed_pct`` and ``signal_on`` to a ``premium_series``.

    The signal uses hysteresis to avoid flapping: it turns on when the absolute EMA reaches ``on_threshold_pct``
    and off only below ``off_threshold_pct``. The EMA covers a symbol's full history and is unaffected by gaps.
    """
    smoothed = materialize(_compute_ema(premiums, weight), "smoothed")
    abs_ema = F.abs("smoothed_pct")
    signal_update = when(abs_ema >= on_threshold_pct, True).when(
        abs_ema < off_threshold_pct, False
    )
    with_previous_signal = with_running_aggregates(
        smoothed,
        ["symbol"],
        col("bucket_start"),
        {"earlier": latest(signal_update)},
        period_index("bucket_start", DAY),
    )
    return with_previous_signal.select(
        *smoothed.columns,
        coalesce(signal_update, "earlier", lit(False)).alias("signal_on")
    )


def _compute_ema(premiums: DataFrame, weight: float) -> DataFrame:
    """Compute the EMA for all hours in parallel using a prefix scan.

    Each hour (at most 360 premiums) applies the affine transform ``decay * level + gain`` to its initial EMA
    level, as does each day. Composing these across days, then across each day's hours, gives every hour's
    initial level.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay_factor = 1 - weight
    null_level = lit(None).cast("double")

    def update_ema(level: Column, premium: Column) -> Column:
        return coalesce(weight * premium + decay_factor * level, premium)

    points = sort_array(collect_list(struct("bucket_start", "premium_pct")))
    by_hour = premiums.groupBy(
        period_index("bucket_start", HOUR).alias("hour"), "symbol"
    ).agg(points.alias("points"))
    hourly_points = materialize(by_hour, "hours")
    values = col("points.premium_pct")
    hour_transform = struct(
        F.pow(lit(decay_factor), size(values)).alias("decay"),
        aggregate(values, lit(0.0), update_ema).alias("gain"),
        values[0].alias("first"),
    )

    def apply_transforms(transforms: Column, level: Column) -> Column:
        return aggregate(
            transforms,
            level,
            lambda acc, x: x.decay * coalesce(acc, x["first"]) + x.gain,
        )

    by_day = hourly_points.groupBy(
        "symbol", floor_div(col("hour"), DAY // HOUR).alias("day")
    ).agg(
        sort_array(collect_list(struct("hour", hour_transform.alias("effect")))).alias(
            "hours"
        )
    )
    hour_transforms = col("hours.effect")
    day_transform = struct(
        aggregate(
            hour_transforms.decay, lit(1.0), lambda product, decay: product * decay
        ).alias("decay"),
        apply_transforms(hour_transforms, lit(0.0)).alias("gain"),
        hour_transforms[0]["first"].alias("first"),
    )
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_levels = transform(
        "hours",
        lambda x, index: struct(
            x.hour,
            apply_transforms(F.slice(hour_transforms, 1, index), col("level")).alias(
                "level"
            ),
        ),
    )
    initial_levels = (
        by_day.withColumn("effect", day_transform)
        .withColumn("earlier", collect_list("effect").over(prior_days_window))
        .withColumn("level", apply_transforms(col("earlier"), null_level))
        .select("symbol", inline(hour_start_levels))
    )
    levels = aggregate(
        values,
        array("level"),
        lambda acc, premium: array_append(
            acc, update_ema(element_at(acc, -1), premium)
        ),
        lambda all_levels: F.slice(all_levels, 2, size(values)),
    )
    smoothed_points = zip_with(
        "points", levels, lambda point, level: point.withField("smoothed_pct", level)
    )
    return hourly_points.join(initial_levels, ["symbol", "hour"]).select(
        "symbol", inline(smoothed_points)
    )
