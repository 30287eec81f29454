"""Parse raw exchange socket frames into ticks. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, replace, try_subtract, unix_millis, when

from spreadscan.functions.columns import with_pushdown_barrier
from spreadscan.functions.json import (
    json_integer,
    parse_json_object,
    get_string_field,
    decode_utf8,
)
from spreadscan.functions.prices import parse_number
from spreadscan.functions.time import period_start
from spreadscan.market import (
    BINANCE,
    BITHUMB,
    EXCHANGES,
    KRW,
    KRW_MARKET_PREFIX,
    UPBIT,
    USDT,
)
from spreadscan.sources.schemas import TICK_COLUMNS

# Ticker event names and partial schemas for the two message formats.
_USDT_TICKER = "24hrMiniTicker"
_KRW_TICKER = "ticker"
_USDT_FRAME_SCHEMA = "e string, s string, c string, result variant, id variant"
_KRW_FRAME_SCHEMA = "type string, code string, trade_price string, trade_volume string"


def with_frame_text(frames: DataFrame) -> DataFrame:
    """Add a ``text`` column with the decoded payload, or null if it is not valid UTF-8."""
    return frames.withColumn("text", decode_utf8(col("payload")))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add the parsed fields to each frame without dropping any rows.

    A frame with a ``price`` is a tick, and has ``symbol``, ``currency``, ``timestamp`` and, on the KRW
    exchanges, the trade's ``volume``. A frame with a ``reason`` is malformed. The rest are ignored without
    being rejected: acknowledgements, other events, other markets and unknown exchanges.
    """
    messages = with_frame_text(frames).withColumn(
        "message",
        parse_json_object(col("text"), f"{_USDT_FRAME_SCHEMA}, {_KRW_FRAME_SCHEMA}"),
    )
    message = col("message")
    exchange = col("exchange")
    is_usdt = exchange == BINANCE
    is_acknowledgement = message["result"].isNotNull() | message["id"].isNotNull()
    fields_df = messages.withColumns(
        {
            "is_ticker": when(
                is_usdt, (message["e"] == _USDT_TICKER) & ~is_acknowledgement
            ).when(exchange.isin(UPBIT, BITHUMB), message["type"] == _KRW_TICKER),
            "market": when(is_usdt, message["s"]).otherwise(message["code"]),
            "quoted": when(is_usdt, message["c"]).otherwise(message["trade_price"]),
        }
    )

    is_ticker = col("is_ticker")
    market = col("market")
    raw_price = col("quoted")
    is_target_ticker = is_ticker & when(is_usdt, market.endswith(USDT)).otherwise(
        market.startswith(KRW_MARKET_PREFIX)
    )
    priced_df = fields_df.withColumn(
        "price", with_pushdown_barrier(when(is_target_ticker, parse_number(raw_price)))
    )
    reason = (
        when(col("payload").isNotNull() & col("text").isNull(), "bad_encoding")
        .when(message.isNull(), "bad_json")
        .when(
            is_usdt & is_ticker & get_string_field(col("text"), message, "s").isNull(),
            "missing_symbol",
        )
        .when(is_target_ticker & raw_price.isNull(), "missing_price")
        .when(is_target_ticker, "bad_price")
    )
    return priced_df.select(
        *frames.columns,
        replace(market, when(is_usdt, USDT).otherwise(KRW_MARKET_PREFIX)).alias(
            "symbol"
        ),
        "price",
        when(is_usdt, USDT).otherwise(KRW).alias("currency"),
        period_start("received_at", 1).alias("timestamp"),
        when(~is_usdt, parse_number(message["trade_volume"])).alias("volume"),
        when(col("price").isNull() & exchange.isin(*EXCHANGES), reason).alias("reason"),
    )


def extract_frame_ticks(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ticks from parsed frames, timestamped with the receive time truncated to the second."""
    return parsed_df.filter(col("price").isNotNull()).select(
        *TICK_COLUMNS, *extra_columns
    )


def extract_rejected_frames(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed frames with their rejection reason and raw payload."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "seq", "exchange", "received_at", "reason", "payload"
    )


def drop_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Prune unused columns and null out the payloads of frames that were not rejected.

    Intended for jobs that persist parsed frames for both ``extract_frame_ticks`` and ``extract_rejected_frames``.
    """
    payload = when(col("reason").isNotNull(), col("payload"))
    return parsed_df.select(
        *TICK_COLUMNS, "received_at", "reason", payload.alias("payload")
    )


def frame_latencies(frames: DataFrame) -> DataFrame:
    """Compute ``latency_ms`` (receive time minus exchange event time) for each frame that has an event time."""
    messages = frames.withColumn(
        "message",
        parse_json_object(decode_utf8(col("payload")), "E variant, timestamp variant"),
    )
    event_time = when(col("exchange") == BINANCE, col("message.E")).otherwise(
        col("message.timestamp")
    )
    latency = try_subtract(unix_millis("received_at"), json_integer(event_time))
    return messages.select(
        "exchange", "received_at", latency.alias("latency_ms")
    ).filter("latency_ms IS NOT NULL")
