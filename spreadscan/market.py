"""Exchanges, currencies and default settings shared by all jobs."""

BINANCE = "binance"
UPBIT = "upbit"
BITHUMB = "bithumb"
EXCHANGES = (BINANCE, UPBIT, BITHUMB)

KRW = "KRW"
USD = "USD"
USDT = "USDT"

# (left, right): a spread is the left price relative to the right price.
STANDARD_PAIRS = ((UPBIT, BINANCE), (BITHUMB, BINANCE), (UPBIT, BITHUMB))

# Naming conventions for market codes, stream subscriptions and topics.
KRW_MARKET_PREFIX = "KRW-"
USDT_STREAM_SUFFIX = "usdt@miniTicker"
TOPIC_PREFIX = "crypto-prices-"

# Default run settings.
FALLBACK_USD_KRW = 1370.0
TOLERANCE_SECONDS = 3
THRESHOLD_PCT = 1.0
UNIVERSE_LIMIT = 100
CAPTURE_SECONDS = 60
