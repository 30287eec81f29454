"""Backward as-of join against a timeline of versions, each valid until it is superseded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    zip_with,
)

from spreadscan.functions.time import HOUR, MICROS_PER_SECOND, floor_div
from spreadscan.operators.ordered import latest, with_running_aggregates
from spreadscan.operators.sizing import MAX_BROADCAST_ROWS
from spreadscan.workspace import materialize

_MAX_VERSIONS_PER_SLOT = 32
_SLOT_MICROS = HOUR * MICROS_PER_SECOND


def asof_join(
    facts: DataFrame,
    time_col: str,
    versions: DataFrame,
    since: str,
    tie_break: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each fact to the version with the latest ``since`` at or before its ``time_col``.

    Ties on ``since`` are resolved by the highest ``tie_break``. All columns of ``versions`` except ``since``
    are added; they are null if the fact's timestamp is null or precedes the first version.

    If the timeline's statistics show it is small and sparse, it is broadcast to avoid shuffling the facts.
    Otherwise it is merged with the facts' distinct timestamps and forward-filled in parallel ranges.
    """
    value_cols = versions.drop(since).columns
    timeline = (
        versions.filter(col(since).isNotNull())
        .groupBy(unix_micros(since).alias("_since"))
        .agg(max_by(struct(*value_cols), tie_break).alias("_version"))
    )
    slot_counts = timeline.groupBy(
        floor_div(col("_since"), _SLOT_MICROS).alias("slot")
    ).count()
    stats = slot_counts.agg(
        F.min("slot"), F.max("slot"), F.sum("count"), F.max("count")
    ).first()
    first_slot, last_slot, num_versions, max_slot_count = (stat or 0 for stat in stats)

    keyed_facts = facts.withColumn("_at", unix_micros(time_col))
    if (
        num_versions + last_slot - first_slot <= max_broadcast_rows
        and max_slot_count <= _MAX_VERSIONS_PER_SLOT
    ):
        joined = _join_by_hour_slot(keyed_facts, timeline, last_slot)
    else:
        joined = _merge(keyed_facts, timeline)
    return joined.select(
        *facts.columns, *[col("_version")[name].alias(name) for name in value_cols]
    )


def _join_by_hour_slot(
    facts: DataFrame, timeline: DataFrame, last_slot: int
) -> DataFrame:
    """Explode versions into the hours they are valid in and broadcast-join them. Later facts use ``last_slot``."""
    sorted_versions = timeline.agg(
        sort_array(collect_list(struct("_since", "_version"))).alias("all")
    )
    next_starts = F.slice("all._since", 2, size("all"))
    intervals = sorted_versions.select(
        inline(
            zip_with(
                "all",
                next_starts,
                lambda version, end: version.withField("_until", end),
            )
        )
    )
    end_slot = coalesce(floor_div(col("_until") - 1, _SLOT_MICROS), lit(last_slot))
    by_slot = intervals.withColumn(
        "_slot", explode(sequence(floor_div(col("_since"), _SLOT_MICROS), end_slot))
    )
    fact_time = col("_at")
    conditions = [
        least(floor_div(fact_time, _SLOT_MICROS), lit(last_slot)) == col("_slot"),
        fact_time >= col("_since"),
        col("_until").isNull() | (fact_time < col("_until")),
    ]
    return facts.join(broadcast(by_slot), conditions, "left")


def _merge(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    fact_times = facts.select("_at").filter(col("_at").isNotNull()).distinct()
    version_starts = timeline.select(
        col("_since").alias("_at"), col("_version").alias("_starting")
    )
    merged = materialize(fact_times.join(version_starts, "_at", "full"), "timeline")
    forward_filled = with_running_aggregates(
        merged, [], col("_at"), {"_earlier": latest(col("_starting"))}
    )
    return facts.join(
        forward_filled.select(
            "_at", coalesce("_starting", "_earlier").alias("_version")
        ),
        "_at",
        "left",
    )
