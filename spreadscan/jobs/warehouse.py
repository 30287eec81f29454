"""Refresh the rate cache, the opportunity table and the daily stats table in a single run."""

from pyspark.sql import DataFrame

from spreadscan.analytics.opportunities import daily_stats
from spreadscan.analytics.rates import compute_spreads_at_cached_rate
from spreadscan.analytics.spreads import nearest_matches, filter_valid_ticks
from spreadscan.jobs.opportunities import replace_opportunities, collect_tick_dates
from spreadscan.jobs.rate_cache import refresh_rate_cache
from spreadscan.market import STANDARD_PAIRS
from spreadscan.sinks.catalog import DAILY_STATS, OPPORTUNITIES
from spreadscan.workspace import materialize, scratch_scope


@scratch_scope()
def write_tables(
    ticks: DataFrame,
    responses: DataFrame,
    cached_rates: DataFrame,
    stored_days: DataFrame,
    output: str,
) -> DataFrame:
    """Cache new rates and overwrite the opportunity and daily stats partitions for the dates in ``ticks``.

    ``ticks`` must be complete for those dates. ``cached_rates`` and ``stored_days`` seed the tables, so a
    rerun after late ticks or new rates gives the same result as a fresh run. Returns the daily stats table.
    """
    spark = ticks.sparkSession
    key_cols = list(DAILY_STATS.key)
    rates = refresh_rate_cache(responses, cached_rates, output).withColumnRenamed(
        "source_id", "id"
    )
    valid_ticks = filter_valid_ticks(ticks)
    dates = collect_tick_dates(valid_ticks)
    replace_opportunities(
        compute_spreads_at_cached_rate(
            nearest_matches(valid_ticks, STANDARD_PAIRS), rates
        ),
        dates,
        output,
    )

    table = DAILY_STATS.at(spark, output)
    table.seed(stored_days)
    computed = materialize(
        daily_stats(OPPORTUNITIES.at(spark, output).read(dates)), "days"
    )
    existing = stored_days.filter(stored_days.date.isin(*dates))
    merged = computed.join(
        existing.select(*key_cols, "id"), key_cols, "left"
    ).unionByName(existing.join(computed, key_cols, "left_anti"))
    table.replace_partitions(merged, covering=dates)
    return table.read()
