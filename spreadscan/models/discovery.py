"""Estimate each exchange's contribution to price discovery for a symbol.

A symbol's log prices share one latent efficient price. A vector error-correction model (VECM) regresses
each log return on the spreads against the first exchange and on lagged returns. An exchange that does
not adjust to close a spread is the price leader.

Spark aggregates a symbol's history into one cross-product matrix; only that matrix is solved in Python.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement, permutations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    log,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadscan.analytics.premium import MAX_PLAUSIBLE_PCT
from spreadscan.analytics.series import forward_fill_quotes
from spreadscan.functions.time import HOUR, seconds_between
from spreadscan.market import EXCHANGES
from spreadscan.operators.blocks import BLOCK_COL, is_primary_block
from spreadscan.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A larger tick-to-tick log return is treated as a bad tick.
_MAX_PRICE_CHANGE = 0.02

# An eigenvalue below these thresholds is rounding noise, meaning that the variables are collinear.
_MIN_VARIATION = 1e-14
_MIN_VARIATION_SHARE = 1e-10

_SHARE_COLUMNS = (
    "information_share",
    "lowest_share",
    "highest_share",
    "component_share",
)


def price_discovery_shares(
    ticks: DataFrame,
    lags: int = 2,
    max_age_seconds: int = 30,
    min_observations: int = 50,
) -> DataFrame:
    """Compute price discovery shares for each symbol and exchange in ``ticks``.

    * ``information_share``: the exchange's share of the efficient price variance (Hasbrouck, 1995).
      Attribution of simultaneous moves depends on the ordering of the exchanges, so this is the mean over
      all orderings; ``lowest_share`` and ``highest_share`` are the bounds.
    * ``component_share``: the exchange's weight in the efficient price (Gonzalo and Granger, 1995), which
      can be negative.

    Both sum to 1 over the exchanges in a symbol's model. The model uses all three exchanges if they can be
    fitted, and otherwise the pair with the most ``observations``: tick timestamps at which all of the model's
    current and lagged prices are at most ``max_age_seconds`` old. Other rows have null shares and a
    ``reason``: ``not_in_model``, ``single_exchange``, ``too_few_observations`` or ``no_variation``.
    """
    fit_args = lags, max_age_seconds, min_observations
    full_models = materialize(
        _fit_discovery_model(ticks, EXCHANGES, *fit_args), "models"
    )
    unfitted_ticks = ticks.join(
        full_models.where(col("shares").isNotNull()).select("symbol"),
        "symbol",
        "left_anti",
    )
    models = reduce(
        DataFrame.union,
        [
            _fit_discovery_model(unfitted_ticks, pair, *fit_args)
            for pair in combinations(EXCHANGES, 2)
        ],
        full_models,
    )
    ranking_key = struct(col("shares").isNotNull(), "observations", "shares")
    best_models = models.groupBy("symbol").agg(F.max(ranking_key).alias("model"))

    markets = (
        ticks.where(col("symbol").isNotNull()).select("symbol", "exchange").distinct()
    )
    exchange_count = count_if(col("exchange").isin(*EXCHANGES)).over(
        Window.partitionBy("symbol")
    )
    exchange_shares = get(
        F.filter("model.shares", lambda share: share["exchange"] == col("exchange")), 0
    )
    observations = zeroifnull("model.observations")
    reason = (
        when(
            col("model.shares").isNotNull(),
            when(exchange_shares.isNull(), "not_in_model"),
        )
        .when(col("venues") < 2, "single_exchange")
        .when(observations < min_observations, "too_few_observations")
        .otherwise("no_variation")
    )
    output_columns = {
        "observations": observations,
        **{name: exchange_shares[name] for name in _SHARE_COLUMNS},
        "reason": reason,
    }
    with_models = markets.withColumn("venues", exchange_count).join(
        best_models, "symbol", "left"
    )
    return with_models.withColumns(output_columns).drop("venues", "model")


def _fit_discovery_model(
    ticks: DataFrame,
    exchanges: Sequence[str],
    lags: int,
    max_age_seconds: int,
    min_observations: int,
) -> DataFrame:
    """Fit a VECM per symbol on ``exchanges``, returning ``observations`` and, if it can be solved, ``shares``."""
    observations, variable_names = _build_observations(
        ticks, exchanges, lags, max_age_seconds
    )
    # Demean within each hour so that the premium's baseline level can drift over time.
    cross_products = [
        F.sum(col(a) * col(b)) - F.sum(a) * F.sum(b) / count("*")
        for a, b in combinations_with_replacement(variable_names, 2)
    ]
    hourly_stats = observations.groupBy(BLOCK_COL, "symbol").agg(
        count("*").alias("n"), array(*cross_products).alias("products")
    )
    symbol_stats = hourly_stats.groupBy("symbol").agg(
        F.sum("n").alias("observations"),
        array(
            *[F.sum(col("products")[index]) for index in range(len(cross_products))]
        ).alias("products"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                has_enough_data = row["observations"] >= min_observations
                if has_enough_data and (
                    shares := _compute_shares(
                        row["products"], len(variable_names), len(exchanges)
                    )
                ):
                    row["shares"] = list(zip(exchanges, *shares))
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    share_ddl = ", ".join(f"{name} double" for name in _SHARE_COLUMNS)
    schema = StructType.fromDDL(
        f"symbol string, observations bigint, shares array<struct<exchange string, {share_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    return symbol_stats.mapInArrow(solve_batches, schema)


def _build_observations(
    ticks: DataFrame, exchanges: Sequence[str], lags: int, max_age_seconds: int
) -> tuple[DataFrame, list[str]]:
    """Return the complete VECM observations and the variable names, ordered as returns, spreads, lagged returns."""
    filled_quotes = forward_fill_quotes(ticks, exchanges, (lags + 2) * max_age_seconds)
    quotes = {name: col("quotes")[name] for name in exchanges}
    log_prices = filled_quotes.withColumns(
        {
            name: when(
                seconds_between(quote["timestamp"], "timestamp") <= max_age_seconds,
                log(quote["price_krw"]),
            )
            for name, quote in quotes.items()
        }
    )
    window = Window.partitionBy(BLOCK_COL, "symbol").orderBy("timestamp")

    def lag_col(name: str, offset: int) -> Column:
        return F.lag(name, offset).over(window) if offset else col(name)

    def log_returns(lag: int) -> dict[str, Column]:
        return {
            f"step_{lag}_{name}": lag_col(name, lag) - lag_col(name, lag + 1)
            for name in exchanges
        }

    spreads = {
        f"gap_{name}": lag_col(name, 1) - lag_col(exchanges[0], 1)
        for name in exchanges[1:]
    }
    variables = log_returns(0) | spreads
    for lag in range(1, lags + 1):
        variables |= log_returns(lag)
    observations = log_prices.withColumns(
        {
            **variables,
            "span": seconds_between(lag_col("timestamp", lags + 1), "timestamp"),
        }
    )

    is_valid = is_primary_block("timestamp", HOUR) & (
        col("span") <= (lags + 1) * max_age_seconds
    )
    for name in variables:
        is_valid &= F.abs(name) <= (
            MAX_PLAUSIBLE_PCT / 100 if name in spreads else _MAX_PRICE_CHANGE
        )
    return observations.where(is_valid), list(variables)


def _compute_shares(
    upper_triangle: list[float], num_variables: int, num_exchanges: int
) -> tuple[np.ndarray, ...] | None:
    """Return the ``_SHARE_COLUMNS`` values per exchange, or None if the variables are constant or collinear."""
    cross_products = np.zeros((num_variables, num_variables))
    cross_products[np.triu_indices(num_variables)] = upper_triangle
    cross_products += np.triu(cross_products, 1).T
    if np.linalg.eigvalsh(cross_products)[0] <= max(
        _MIN_VARIATION, _MIN_VARIATION_SHARE * np.trace(cross_products)
    ):
        return None

    coefficients = np.linalg.solve(
        cross_products[num_exchanges:, num_exchanges:],
        cross_products[num_exchanges:, :num_exchanges],
    )
    residual_scatter = (
        cross_products[:num_exchanges, :num_exchanges]
        - cross_products[:num_exchanges, num_exchanges:] @ coefficients
    )
    # The efficient price weights are orthogonal to the error-correction coefficients.
    weights = np.linalg.svd(coefficients[: num_exchanges - 1])[2][-1]

    shares_by_order = []
    for order in map(list, permutations(range(num_exchanges))):
        contributions = (
            weights[order] @ np.linalg.cholesky(residual_scatter[np.ix_(order, order)])
        ) ** 2
        shares_by_order.append((contributions / contributions.sum())[np.argsort(order)])
    return (
        np.mean(shares_by_order, axis=0),
        np.min(shares_by_order, axis=0),
        np.max(shares_by_order, axis=0),
        weights / weights.sum(),
    )
