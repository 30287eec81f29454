"""Join rows to per-key aggregates when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_ROWS = 64


def skew_aware_join(rows: DataFrame, key_stats: DataFrame, key: str) -> DataFrame:
    """Join materialized ``rows`` to ``key_stats``, which has one row per ``key`` with its row count in ``members``.

    At most ``MAX_HOT_KEYS`` keys can each hold more than ``1 / MAX_HOT_KEYS`` of the rows. These hot keys are
    broadcast, so their rows are never shuffled. The rest use a shuffle join and are too small to cause stragglers.
    """
    is_hot = col("members") > max(_MIN_HOT_KEY_ROWS, rows.count() // MAX_HOT_KEYS)
    hot_keys = broadcast(key_stats.filter(is_hot))
    non_skewed_rows = rows.join(hot_keys, key, "left_anti").join(
        key_stats.filter(~is_hot), key
    )
    return rows.join(hot_keys, key).unionByName(non_skewed_rows)
