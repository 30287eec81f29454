"""Explicit schema definitions. Schema inference is never used."""

# Fields of a tick message or capture line, in order. ``seq``, the arrival order, is carried separately.
TICK_FIELDS = ("exchange", "symbol", "price", "currency", "timestamp")
TICK_COLUMNS = ("seq", *TICK_FIELDS)

TICK_SCHEMA = (
    "exchange string, symbol string, price double, currency string, timestamp timestamp"
)
SEQUENCED_TICK_SCHEMA = f"seq bigint, {TICK_SCHEMA}"

# Export schema for the spread between two matched ticks.
SPREAD_SCHEMA = (
    "symbol string, exchange_left string, price_left_krw double, exchange_right string, price_right_krw double, "
    "spread_krw double, spread_pct double, buy_exchange string, sell_exchange string, timestamp timestamp"
)
SPREAD_FIELDS = tuple(field.split()[0] for field in SPREAD_SCHEMA.split(", "))

# Storage schemas for the rate cache, the opportunity table and the daily stats table.
MAX_NAME_LENGTH = 20
RATE_SCHEMA = "base_currency string, target_currency string, rate decimal(15,6), fetched_at timestamp"
OPPORTUNITY_SCHEMA = (
    "symbol string, buy_exchange string, buy_price_krw decimal(20,2), sell_exchange string, "
    "sell_price_krw decimal(20,2), spread_krw decimal(20,2), spread_pct decimal(8,4), "
    "exchange_rate decimal(15,6), detected_at timestamp"
)
DAILY_STATS_SCHEMA = (
    "symbol string, date date, avg_spread_pct decimal(8,4), max_spread_pct decimal(8,4), "
    "min_spread_pct decimal(8,4), opportunity_count int"
)

INPUT_TABLES = {
    "ticks": SEQUENCED_TICK_SCHEMA,
    "feed_frames": "seq bigint, exchange string, received_at timestamp, payload binary",
    "topic_records": (
        "record_id bigint, topic string, partition_no int, offset_no bigint, appended_at timestamp, "
        "record_key binary, record_value binary"
    ),
    "put_refusals": "record_id bigint, attempt int, error_code string",
    "capture_lines": "file_id bigint, line_no bigint, line string",
    "listing_snapshots": "run_id bigint, exchange string, fetched_at timestamp, http_status int, payload string",
    "rate_responses": "response_id bigint, fetched_at timestamp, http_status int, payload string",
    "exchange_rates": f"id bigint, {RATE_SCHEMA}",
    "stored_opportunities": f"id bigint, {OPPORTUNITY_SCHEMA}",
    "stored_daily_stats": f"id bigint, {DAILY_STATS_SCHEMA}",
}
