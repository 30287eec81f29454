"""Parse the tradable symbols from each exchange's market-list response."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    json_object_keys,
    lit,
    map_keys,
    replace,
    transform,
    when,
)

from spreadscan.functions.json import (
    parse_json_object,
    parse_json_object_array,
    json_string,
)
from spreadscan.market import BINANCE, BITHUMB, KRW_MARKET_PREFIX, UPBIT, USDT

# Partial response schemas. Upbit returns an array of objects; the other exchanges return a single object.
_UPBIT_ENTRY_SCHEMA = "market string"
_BINANCE_RESPONSE_SCHEMA = (
    "symbols array<struct<baseAsset variant, quoteAsset string, status string>>"
)
_BITHUMB_RESPONSE_SCHEMA = "data map<string, string>"


def parse_listings(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its distinct ``symbols`` as an array.

    The array is null if the request failed: an error status, a body that is not JSON matching the exchange's
    schema, or an unknown exchange. An empty array means a valid response with no listings.
    """
    exchange = col("exchange")

    def get_response_body(exchange_name: str) -> Column:
        return when(
            (exchange == exchange_name) & (col("http_status") == HTTPStatus.OK.value),
            col("payload"),
        )

    parsed_df = (
        snapshots.withColumn(
            "upbit",
            parse_json_object_array(get_response_body(UPBIT), _UPBIT_ENTRY_SCHEMA),
        )
        .withColumn(
            "binance",
            parse_json_object(get_response_body(BINANCE), _BINANCE_RESPONSE_SCHEMA),
        )
        .withColumn(
            "bithumb",
            parse_json_object(get_response_body(BITHUMB), _BITHUMB_RESPONSE_SCHEMA),
        )
    )
    symbols = coalesce(
        _upbit_symbols(col("upbit")),
        _binance_symbols(col("binance.symbols")),
        _bithumb_symbols(col("bithumb"), col("payload")),
    )
    return parsed_df.select(
        "run_id", "exchange", "fetched_at", array_distinct(symbols).alias("symbols")
    )


def _upbit_symbols(entries: Column) -> Column:
    krw_markets = F.filter(
        entries["market"], lambda market: market.startswith(KRW_MARKET_PREFIX)
    )
    return transform(
        krw_markets, lambda market: replace(market, lit(KRW_MARKET_PREFIX))
    )


def _binance_symbols(entries: Column) -> Column:
    def get_tradable_asset(entry: Column) -> Column:
        is_tradable = (entry["quoteAsset"] == USDT) & (entry["status"] == "TRADING")
        return when(is_tradable, json_string(entry["baseAsset"]))

    return array_compact(transform(entries, get_tradable_asset))


def _bithumb_symbols(response: Column, payload: Column) -> Column:
    """Return the symbols in ``data``: an empty array if it is missing, or null if it is not a JSON object."""
    is_data_missing = response.isNotNull() & ~array_contains(
        json_object_keys(payload), "data"
    )
    return coalesce(
        array_remove(map_keys(response["data"]), "date"), when(is_data_missing, array())
    )
