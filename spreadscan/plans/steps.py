"""Individual steps of the larger jobs, for inspecting intermediate results or a single exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spreadscan.analytics import spreads as core
from spreadscan.analytics import universe
from spreadscan.market import BINANCE, BITHUMB, UPBIT
from spreadscan.sources import frames
from spreadscan.sources.listings import parse_listings
from spreadscan.sources.records import decode_records
from spreadscan.sources.schemas import TICK_FIELDS
from spreadscan.sources.tables import read_table

_MATCH_KEYS = ("seq_left", "seq_right", *core.SYMBOL_AND_PAIR)


def _load_exchange_ticks(
    spark: SparkSession, data_dir: str, exchange: str
) -> DataFrame:
    raw_frames = read_table(spark, data_dir, "feed_frames").filter(
        col("exchange") == exchange
    )
    return frames.extract_frame_ticks(frames.parse_frames(raw_frames))


def _load_exchange_symbols(
    spark: SparkSession, data_dir: str, exchange: str
) -> DataFrame:
    snapshots = read_table(spark, data_dir, "listing_snapshots").filter(
        col("exchange") == exchange
    )
    return universe.extract_listed_symbols(parse_listings(snapshots)).select(
        "run_id", "symbol"
    )


def _load_lookup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.build_lookup_runs(
        parse_listings(read_table(spark, data_dir, "listing_snapshots"))
    )


def _load_pairs_by_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    pairs = core.get_exchange_pairs(read_table(spark, data_dir, "ticks"))
    return pairs.filter(col("pair_kind") == kind).select(*core.PAIR)


def read_raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw frames with the payload decoded as text, or null if it is not valid UTF-8."""
    return frames.with_frame_text(read_table(spark, data_dir, "feed_frames")).drop(
        "payload"
    )


def binance_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from Binance frames."""
    return _load_exchange_ticks(spark, data_dir, BINANCE)


def upbit_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from Upbit frames."""
    return _load_exchange_ticks(spark, data_dir, UPBIT)


def bithumb_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from Bithumb frames."""
    return _load_exchange_ticks(spark, data_dir, BITHUMB)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decodable messages from all topics as a single consumer receives them, including duplicates."""
    records = decode_records(read_table(spark, data_dir, "topic_records"))
    return records.filter("decodable").select("record_id", "topic", *TICK_FIELDS)


def upbit_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols in Upbit's KRW markets for each run."""
    return _load_exchange_symbols(spark, data_dir, UPBIT)


def binance_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that trade against USDT on Binance for each run."""
    return _load_exchange_symbols(spark, data_dir, BINANCE)


def bithumb_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols listed on Bithumb for each run."""
    return _load_exchange_symbols(spark, data_dir, BITHUMB)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's symbol universe: the first 100 symbols listed on both Upbit and Binance."""
    common_symbols = universe.common_symbols(_load_lookup_runs(spark, data_dir))
    return common_symbols.filter("in_universe").select(
        "run_id", "symbol", "sort_position"
    )


def three_way_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols listed on all three exchanges for each run."""
    return (
        universe.common_symbols(_load_lookup_runs(spark, data_dir))
        .filter("on_bithumb")
        .select("run_id", "symbol")
    )


def bithumb_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bithumb's subscriptions per run: the universe symbols it lists, or all of them if its lookup failed."""
    return (
        universe.subscriptions(_load_lookup_runs(spark, data_dir))
        .filter(col("exchange") == BITHUMB)
        .select("run_id", "symbol")
    )


def market_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market codes each feed must subscribe to, based on the latest usable run."""
    return universe.get_current_subscriptions(_load_lookup_runs(spark, data_dir))


def exchange_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange with the currency and sequence number of its first tick."""
    return core.get_exchange_currencies(read_table(spark, data_dir, "ticks"))


def cross_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every KRW exchange with every USDT exchange."""
    return _load_pairs_by_kind(spark, data_dir, "cross_currency")


def domestic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the KRW exchanges with each other, with the first-seen exchange on the left."""
    return _load_pairs_by_kind(spark, data_dir, "domestic")


def to_krw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both prices of each match, in the quote currency and in KRW."""
    matches = core.detect_spreads(read_table(spark, data_dir, "ticks"))
    return matches.select(
        *_MATCH_KEYS, "price_left", "price_left_krw", "price_right", "price_right_krw"
    )


def spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's spread in KRW, as a signed percentage and as an absolute percentage."""
    matches = core.detect_spreads(read_table(spark, data_dir, "ticks"))
    return matches.select(
        *_MATCH_KEYS,
        "spread_krw",
        "spread_pct",
        F.abs("spread_pct").alias("abs_spread_pct")
    )


def trade_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell exchange for each match."""
    return core.detect_spreads(read_table(spark, data_dir, "ticks")).select(
        *_MATCH_KEYS, "buy_exchange", "sell_exchange"
    )
