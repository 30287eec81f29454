"""Daily batch job that updates the daily stats table from the opportunity table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_utc_timestamp, when

from spreadscan.analytics.opportunities import daily_stats
from spreadscan.sinks.catalog import DAILY_STATS
from spreadscan.workspace import materialize


def upsert_daily_stats(
    opportunities: DataFrame,
    stored: DataFrame,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Recompute and upsert the daily stats from ``first_date`` through ``last_date`` in time zone ``zone``.

    The first run seeds the daily table from ``stored``. Existing rows keep their ``id``, and days
    without opportunities are not rewritten. Returns the full table with an ``action`` column:
    ``updated`` or ``inserted`` relative to ``stored``, or ``kept`` if this run didn't recompute the row.
    """
    table = DAILY_STATS.at(opportunities.sparkSession, output)
    table.seed(stored)

    # Filter on the raw timestamp: predicates on the derived date are not pushed down to the scan.
    if first_date is not None:
        opportunities = opportunities.filter(
            col("detected_at") >= _start_of_day(first_date, zone)
        )
    if last_date is not None:
        opportunities = opportunities.filter(
            col("detected_at") < _start_of_day(last_date + timedelta(days=1), zone)
        )

    key_cols = list(DAILY_STATS.key)
    computed = materialize(daily_stats(opportunities, zone), "days")
    table.merge(computed.join(table.read().select(*key_cols, "id"), key_cols, "left"))

    action = (
        when(col("computed").isNull(), "kept")
        .when(col("id").isNull(), "inserted")
        .otherwise("updated")
    )
    flagged = table.read().join(
        computed.select(*key_cols, lit(True).alias("computed")), key_cols, "left"
    )
    return flagged.select(*table.columns, action.alias("action"))


def _start_of_day(day: date, zone: str) -> Column:
    return to_utc_timestamp(lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp"), zone)
