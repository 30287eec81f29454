"""Cluster symbols by activity and premium behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log, stddev_pop

from spreadscan.analytics.spreads import is_opportunity
from spreadscan.session import run_together
from spreadscan.workspace import materialize


def symbol_profiles(premiums: DataFrame, min_buckets: int = 5) -> DataFrame:
    """Aggregate a ``premium_series`` per symbol: bucket count, mean, standard deviation and opportunity rate."""
    profiles = premiums.groupBy("symbol").agg(
        count("*").alias("buckets"),
        avg("premium_pct").alias("avg_pct"),
        stddev_pop("premium_pct").alias("stddev_pct"),
        avg(is_opportunity(pct="premium_pct").cast("double")).alias("open_share"),
    )
    return profiles.filter(col("buckets") >= min_buckets)


def symbol_segments(
    premiums: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return ``symbol_profiles`` with a ``segment`` assigned by k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` seeded runs is used.
    """
    profiles = materialize(symbol_profiles(premiums), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    assembler = VectorAssembler(
        inputCols=["activity", "avg_pct", "stddev_pct", "open_share"],
        outputCol="figures",
    )
    assembled_df = assembler.transform(profiles.withColumn("activity", log("buckets")))
    scaled_df = (
        StandardScaler(inputCol="figures", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    estimators = [
        KMeans(k=num_segments, predictionCol="segment", maxIter=100, seed=seed)
        for seed in range(num_runs)
    ]
    models = run_together(
        scaled_df.sparkSession,
        *[partial(estimator.fit, scaled_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles.columns, "segment")
