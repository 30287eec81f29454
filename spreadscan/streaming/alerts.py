"""Derive rate-limited alerts and sessions from the opportunity stream."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    unix_micros,
    zeroifnull,
)

from spreadscan.analytics.opportunities import SYMBOL_AND_ROUTE
from spreadscan.functions.time import (
    DAY,
    MICROS_PER_SECOND,
    period_index,
    seconds_between,
)
from spreadscan.market import THRESHOLD_PCT
from spreadscan.operators.cooldown import apply_cooldown
from spreadscan.operators.ordered import (
    equal_width_ranges,
    highest,
    total,
    with_running_aggregates,
)
from spreadscan.session import run_together
from spreadscan.sinks.table import TableSpec
from spreadscan.streaming.runtime import StateTable, Stage, StreamJob, StreamSettings
from spreadscan.streaming.settling import WindowFinalizer, FinalizedWindow
from spreadscan.workspace import materialize

_ROUTE_SCHEMA = "symbol string, buy_exchange string, sell_exchange string"

ALERTS = TableSpec(
    "alerts",
    f"id bigint, {_ROUTE_SCHEMA}, spread_pct decimal(8,4), detected_at timestamp, suppressed_before bigint",
)
SESSIONS = TableSpec(
    "opportunity_sessions",
    f"{_ROUTE_SCHEMA}, started_at timestamp, ended_at timestamp, opportunity_count bigint, max_spread_pct decimal(8,4)",
)

# Last alert per route. ``number`` is its row index relative to the route's first row in the next batch, so is negative.
_ALERT_STATE_SCHEMA = f"{_ROUTE_SCHEMA}, detected_at timestamp, number bigint"


def start_alerts(
    opportunities: DataFrame,
    output: str,
    cooldown_seconds: int = 300,
    threshold_pct: float = THRESHOLD_PCT,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Append an alert for each opportunity detected at least ``cooldown_seconds`` after its route's last alert.

    Each alert records how many rows were suppressed for its symbol and route since the previous alert. Suppressed
    rows don't extend the cooldown. Micro-batches must arrive in ``id`` order.
    """
    stage = Stage(opportunities.sparkSession, output, "alerts", settings)
    alert_state = StateTable(stage, _ALERT_STATE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        triggered_df = materialize(
            _select_alerts(
                batch_df, alert_state.read(spark, batch_id), cooldown_seconds
            ),
            "alerts",
        )
        prev_index = lag("number").over(
            Window.partitionBy(*SYMBOL_AND_ROUTE).orderBy("number")
        )
        alerts = triggered_df.withColumn(
            "suppressed_before", zeroifnull(col("number") - prev_index - 1)
        )
        run_together(
            spark,
            lambda: ALERTS.at(spark, output).append_batch(
                alerts.filter(col("number") >= 0), batch_id
            ),
            lambda: alert_state.write(
                _next_alert_state(triggered_df, batch_df), batch_id
            ),
        )

    eligible_df = opportunities.filter(col("spread_pct") >= threshold_pct)
    return stage.for_each_batch(
        eligible_df.select("id", *SYMBOL_AND_ROUTE, "spread_pct", "detected_at"),
        write_batch,
    )


def _select_alerts(
    batch_df: DataFrame, last_alerts: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return the alerts from state and the batch rows that trigger an alert, with their row index ``number``.

    Only a row with a later timestamp than all preceding rows can trigger an alert. Filtering on this leaves
    at most one row per route and timestamp for the cooldown step, which must scan each route sequentially.
    """
    running_aggs = {"number": total(lit(1)), "latest": highest(col("detected_at"))}
    indexed_df = with_running_aggregates(
        batch_df,
        SYMBOL_AND_ROUTE,
        col("id"),
        running_aggs,
        equal_width_ranges(batch_df, "id"),
    )
    monotonic_df = indexed_df.filter(
        col("latest").isNull() | (col("detected_at") > col("latest"))
    ).drop("latest")
    candidates = monotonic_df.unionByName(last_alerts, allowMissingColumns=True)
    return apply_cooldown(
        candidates, SYMBOL_AND_ROUTE, "number", "detected_at", cooldown_seconds
    )


def _next_alert_state(triggered_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    last_alerts = triggered_df.groupBy(*SYMBOL_AND_ROUTE).agg(
        F.max("detected_at").alias("detected_at"), F.max("number").alias("number")
    )
    with_counts = last_alerts.join(
        batch_df.groupBy(*SYMBOL_AND_ROUTE).count(), list(SYMBOL_AND_ROUTE), "left"
    )
    return with_counts.withColumn("number", col("number") - zeroifnull("count")).drop(
        "count"
    )


def start_opportunity_sessions(
    opportunities: DataFrame,
    output: str,
    quiet_seconds: int = 60,
    settings: StreamSettings = StreamSettings(),
) -> StreamJob:
    """Sessionize opportunities by symbol and route, and append each session once it is final.

    An inactivity gap longer than ``quiet_seconds`` closes a session. Open sessions are carried over
    in state from one finalized window to the next.
    """
    stage = Stage(opportunities.sparkSession, output, "opportunity_sessions", settings)
    stage.require_unchanged(quiet_seconds=quiet_seconds)
    session_state = StateTable(stage, SESSIONS.schema)

    def write_window(window: FinalizedWindow) -> None:
        spark = window.rows.sparkSession
        open_sessions = session_state.read(spark, window.number)
        sessions = materialize(
            _sessionize(window.rows, open_sessions, quiet_seconds), "sessions"
        )
        is_final = (
            unix_micros("ended_at") < window.end - quiet_seconds * MICROS_PER_SECOND
        )
        run_together(
            spark,
            lambda: SESSIONS.at(spark, output).append_batch(
                sessions.filter(is_final), window.number
            ),
            lambda: session_state.write(sessions.filter(~is_final), window.number),
        )

    finalizer = WindowFinalizer(
        stage,
        f"{_ROUTE_SCHEMA}, spread_pct decimal(8,4), detected_at timestamp",
        "detected_at",
        write_window,
    )
    timestamped_df = opportunities.filter(col("detected_at").isNotNull())
    return finalizer.start(
        timestamped_df.select(*SYMBOL_AND_ROUTE, "spread_pct", "detected_at")
    )


def _sessionize(
    rows: DataFrame, open_sessions: DataFrame, quiet_seconds: int
) -> DataFrame:
    """Group rows into sessions and merge them with the open sessions.

    To limit skew from busy routes, rows are pre-aggregated into ``quiet_seconds`` buckets, then merged per day.
    This is safe because a bucket is too short to contain a session gap.
    """
    buckets = rows.groupBy(
        *SYMBOL_AND_ROUTE, period_index("detected_at", quiet_seconds)
    ).agg(
        F.min("detected_at").alias("started_at"),
        F.max("detected_at").alias("ended_at"),
        count("*").alias("opportunity_count"),
        F.max("spread_pct").alias("max_spread_pct"),
    )
    daily_sessions = _merge_sessions(
        buckets, period_index("started_at", DAY), quiet_seconds
    )
    return _merge_sessions(
        daily_sessions.unionByName(open_sessions), lit(0), quiet_seconds
    )


def _merge_sessions(
    partial_sessions: DataFrame, partition_key: Column, quiet_seconds: int
) -> DataFrame:
    window_spec = Window.partitionBy(*SYMBOL_AND_ROUTE, "within").orderBy("started_at")
    is_new_session = (
        seconds_between(lag("ended_at").over(window_spec), "started_at") > quiet_seconds
    )
    return (
        partial_sessions.withColumn("within", partition_key)
        .withColumn("after_quiet", is_new_session)
        .withColumn("session", count_if("after_quiet").over(window_spec))
        .groupBy(*SYMBOL_AND_ROUTE, "within", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("opportunity_count").alias("opportunity_count"),
            F.max("max_spread_pct").alias("max_spread_pct"),
        )
        .drop("within", "session")
    )
