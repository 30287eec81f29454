"""Parse the USD/KRW rate from the rate service's responses."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from spreadscan.functions.json import is_json_missing, json_number, parse_json_object
from spreadscan.market import FALLBACK_USD_KRW, KRW


def parse_rate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response, with either a rate or a failure ``reason``.

    ``usd_krw`` is the value as received. ``rate`` is that value cast to the cache's decimal type, or null on overflow.
    """
    parsed_df = responses.withColumn(
        "answer", parse_json_object(col("payload"), f"rates struct<{KRW} variant>")
    )
    raw_rate = col("answer.rates")[KRW]
    is_http_ok = col("http_status").eqNullSafe(HTTPStatus.OK.value)
    reason = (
        when(~is_http_ok, "bad_status")
        .when(col("answer").isNull(), "bad_json")
        .when(is_json_missing(raw_rate), "missing_rate")
        .when(json_number(raw_rate).isNull(), "bad_rate")
    )
    is_valid = col("reason").isNull()
    return parsed_df.withColumn("reason", reason).select(
        *responses.columns,
        when(is_valid, raw_rate.try_cast("double")).alias("usd_krw"),
        when(is_valid, raw_rate.try_cast("string").try_cast("decimal(15,6)")).alias(
            "rate"
        ),
        "reason",
    )


def rates_or_fallback(
    responses: DataFrame, fallback: float = FALLBACK_USD_KRW
) -> DataFrame:
    """Return the effective rate for each response, using ``fallback`` for failed responses."""
    return parse_rate_responses(responses).select(
        "response_id",
        "fetched_at",
        coalesce("usd_krw", lit(fallback)).alias("usd_krw"),
        col("reason").isNotNull().alias("used_fallback"),
    )


def current_rate(responses: DataFrame, fallback: float = FALLBACK_USD_KRW) -> float:
    """Return the rate from the latest response. If it failed, return ``fallback``, never an older rate."""
    latest_df = responses.orderBy(desc("fetched_at"), desc("response_id")).limit(1)
    row = rates_or_fallback(latest_df, fallback).first()
    return fallback if row is None else row.usd_krw
