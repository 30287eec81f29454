"""Specs for tables written by multiple jobs. ``SPEC.at(spark, root)`` opens a table under an output folder."""

from spreadscan.sinks.table import TableSpec
from spreadscan.sources import schemas

BY_DATE = ("date",)
BY_HOUR = ("hour",)
BY_SYMBOL_AND_TIME = ("symbol", "detected_at")

TICKS = TableSpec(
    "ticks", f"{schemas.SEQUENCED_TICK_SCHEMA}, date date", ("seq",), BY_DATE
)

OPPORTUNITIES = TableSpec(
    "opportunities",
    f"seq_left bigint, seq_right bigint, {schemas.OPPORTUNITY_SCHEMA}, date date",
    ("seq_left", "seq_right"),
    BY_DATE,
    BY_SYMBOL_AND_TIME,
)

# Rows that streaming jobs add to the opportunity table, ordered by time and ``id``.
# The log is append-only, so downstream jobs can read it as a stream.
OPPORTUNITY_LOG = TableSpec(
    "opportunity_log",
    schemas.INPUT_TABLES["stored_opportunities"],
    ("id",),
    sort_by=("id",),
    sort_across_files=True,
)

DAILY_STATS = TableSpec(
    "daily_stats",
    f"{schemas.DAILY_STATS_SCHEMA}, id bigint",
    ("symbol", "date"),
    BY_DATE,
)

REJECTED_FRAMES = TableSpec(
    "quarantine/frames",
    "seq bigint, exchange string, received_at timestamp, reason string, payload binary",
    ("seq",),
)

UNSTORABLE_OPPORTUNITIES = TableSpec(
    "quarantine/opportunities",
    "seq_left bigint, seq_right bigint, symbol string, buy_exchange string, buy_price_krw double, "
    "sell_exchange string, sell_price_krw double, spread_krw double, spread_pct double, "
    "exchange_rate double, detected_at timestamp, reason string",
    ("seq_left", "seq_right"),
)
