"""Parse live frames and publish price changes to the tick topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spreadscan.analytics.feeds import (
    MARKET,
    is_price_change,
    get_latest_prices,
    filter_priced_ticks,
    with_previous_price,
)
from spreadscan.market import EXCHANGES
from spreadscan.operators.ordered import equal_width_ranges
from spreadscan.session import run_together
from spreadscan.sinks.catalog import REJECTED_FRAMES
from spreadscan.sinks.table import TableSpec
from spreadscan.sinks.topics import KafkaTopics, TopicFolders
from spreadscan.sources import schemas
from spreadscan.sources.frames import (
    extract_rejected_frames,
    extract_frame_ticks,
    parse_frames,
    drop_valid_payloads,
)
from spreadscan.streaming.runtime import StateTable, Stage, StreamJob, StreamSettings
from spreadscan.workspace import materialize

PRICE_CHANGES = TableSpec(
    "price_changes", f"{schemas.SEQUENCED_TICK_SCHEMA}, previous_price double"
)

_LAST_PRICES = "exchange string, symbol string, seq bigint, price double"


def rejected_frames_spec(exchanges: Sequence[str]) -> TableSpec:
    """Return the quarantine table spec for these exchanges' ingest job. Jobs sharing an output each get their own."""
    return TableSpec(
        f"quarantine/live_frames/{_job_name(exchanges)}", REJECTED_FRAMES.schema
    )


def start_price_changes(
    ticks: DataFrame, output: str, settings: StreamSettings = StreamSettings()
) -> StreamJob:
    """Append ticks that change their market's price to a table, along with the ``previous_price``.

    Micro-batches must arrive in ``seq`` order; rows within a batch may be unordered. Each market's
    last price is kept in state that never expires and survives restarts.
    """
    stage = Stage(ticks.sparkSession, output, "price_changes", settings)
    state = StateTable(stage, _LAST_PRICES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        combined_ticks = _union_with_last_ticks(batch, state.read(spark, batch_id))
        run_together(
            spark,
            lambda: PRICE_CHANGES.at(spark, output).append_batch(
                _filter_new_price_changes(combined_ticks, batch), batch_id
            ),
            lambda: state.write(get_latest_prices(combined_ticks), batch_id),
        )

    return stage.for_each_batch(filter_priced_ticks(ticks), process_batch)


def start_ingest(
    frames: DataFrame,
    subscriptions: DataFrame,
    output: str,
    exchanges: Sequence[str] = EXCHANGES,
    broker: KafkaTopics | None = None,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Parse frames from ``exchanges`` and publish the subscribed markets' price changes to their topics.

    ``subscriptions`` lists the ``exchange`` and ``symbol`` pairs to publish and is read once at startup.
    Unparseable frames are quarantined. Micro-batches must arrive in ``seq`` order.
    Without a ``broker``, topics are written as directories under ``output``.
    """
    stage = Stage(
        frames.sparkSession, output, f"ingest/{_job_name(exchanges)}", settings
    )
    state = StateTable(stage, _LAST_PRICES)
    subscribed_markets = materialize(
        subscriptions.select(*MARKET).distinct(), "subscriptions"
    ).withColumn("wanted", lit(True))
    topics = broker or TopicFolders(
        frames.sparkSession, output, publisher=_job_name(exchanges)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        combined_ticks = _union_with_last_ticks(
            extract_frame_ticks(batch.filter("wanted"), "received_at"),
            state.read(spark, batch_id),
        )
        # Computing the batch's seq ranges populates its cache. Writes started earlier would each re-parse the frames.
        changes = _filter_new_price_changes(combined_ticks, batch)
        run_together(
            spark,
            lambda: topics.publish(changes, batch_id),
            lambda: state.write(get_latest_prices(combined_ticks), batch_id),
            lambda: rejected_frames_spec(exchanges)
            .at(spark, output)
            .append_batch(extract_rejected_frames(batch), batch_id),
        )

    parsed_frames = drop_valid_payloads(
        parse_frames(frames.filter(col("exchange").isin(*exchanges)))
    )
    return stage.for_each_batch(
        parsed_frames.join(subscribed_markets, list(MARKET), "left"), process_batch
    )


def _job_name(exchanges: Sequence[str]) -> str:
    return "-".join(sorted(exchanges))


def _union_with_last_ticks(ticks: DataFrame, last_ticks: DataFrame) -> DataFrame:
    """Union a micro-batch's ticks with each market's last tick from previous batches."""
    return ticks.unionByName(
        last_ticks.withColumn("remembered", lit(True)), allowMissingColumns=True
    )


def _filter_new_price_changes(combined_ticks: DataFrame, batch: DataFrame) -> DataFrame:
    lagged_ticks = with_previous_price(combined_ticks, equal_width_ranges(batch, "seq"))
    return lagged_ticks.filter(is_price_change() & col("remembered").isNull()).drop(
        "remembered"
    )
