"""Pivot facts from long to wide format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_means(
    facts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    measure_col: str = "measure",
    value_col: str = "value",
) -> DataFrame:
    """Return one row per key that has any of the measures, with each mean in a column named after the lowercased measure.

    Missing measures default to 0. Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    measure = F.col(measure_col)
    means = [
        F.coalesce(F.avg(F.when(measure == name, F.col(value_col))), F.lit(0.0)).alias(
            name.lower()
        )
        for name in measures
    ]
    return facts.filter(measure.isin(list(measures))).groupBy(*keys).agg(*means)
