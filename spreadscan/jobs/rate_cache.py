"""Add newly fetched USD/KRW rates to the rate cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from spreadscan.functions.time import period_start
from spreadscan.market import KRW, USD
from spreadscan.session import run_together
from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas
from spreadscan.sources.rate_service import parse_rate_responses
from spreadscan.workspace import materialize, scratch_scope

RATE_CACHE = TableSpec(
    "rate_cache",
    f"origin string, source_id bigint, {schemas.RATE_SCHEMA}",
    ("fetched_at", "base_currency", "target_currency"),
)
QUARANTINED_RESPONSES = TableSpec(
    "quarantine/rate_responses",
    f"{schemas.INPUT_TABLES['rate_responses']}, reason string",
    ("response_id",),
)


@scratch_scope()
def refresh_rate_cache(
    responses: DataFrame, cached: DataFrame, output: str
) -> DataFrame:
    """Append one rate for each second that has a valid response and no cached rate, and return the cache.

    The first run seeds the cache table from ``cached``. The fallback rate is never cached: responses
    without a positive rate that fits the column type are quarantined with a rejection reason.
    """
    spark = responses.sparkSession
    cache = RATE_CACHE.at(spark, output)
    cache.seed(cached.withColumns({"origin": lit("cached"), "source_id": col("id")}))

    out_of_range = when(col("rate").isNull() | (col("rate") <= 0), "out_of_range")
    validated = materialize(
        parse_rate_responses(responses).withColumn(
            "reason", coalesce("reason", out_of_range)
        ),
        "responses",
    )
    fetched_rates = (
        validated.filter(col("reason").isNull())
        .groupBy(period_start("fetched_at", 1).alias("fetched_at"))
        .agg(
            F.max("response_id").alias("source_id"),
            max_by("rate", "response_id").alias("rate"),
        )
        .withColumns(
            {
                "origin": lit("fetched"),
                "base_currency": lit(USD),
                "target_currency": lit(KRW),
            }
        )
    )
    run_together(
        spark,
        lambda: cache.append_missing(fetched_rates),
        lambda: QUARANTINED_RESPONSES.at(spark, output).append_missing(
            validated.filter(col("reason").isNotNull())
        ),
    )
    return cache.read()
