"""Cluster organisations with similar achievement rates into peer groups using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.operators.cells import filter_valid_rates
from tallypress.storage.scratch import materialise

# The indicators whose rates make up an organisation's profile (its feature vector).
PROFILE_INDICATORS = ("BRW11", "BRW12", "SNS31", "SLR42")


def assign_peer_groups(
    cells_df: DataFrame,
    indicators: Sequence[str] = PROFILE_INDICATORS,
    num_groups: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return the mean rate per indicator and the ``peer_group`` of each organisation that has all the indicators.

    All rates are on the same scale, so no feature scaling is applied.
    """
    mean_exprs = {
        f"rate_{code.lower()}": F.avg(F.when(F.col("ind_code") == code, F.col("rate")))
        for code in indicators
    }
    rates_df = filter_valid_rates(
        cells_df.filter(F.col("ind_code").isin(list(indicators))), min_denominator=1
    )
    profiles_df = materialise(
        rates_df.groupBy("org_code")
        .agg(*(expr.alias(name) for name, expr in mean_exprs.items()))
        .dropna(),
        "profiles",
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("peer_group", F.lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*mean_exprs))
    )
    # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
    model = KMeans(
        k=num_groups, seed=seed, maxIter=100, solver="row", predictionCol="peer_group"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
