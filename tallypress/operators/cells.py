"""Build and filter cells. A cell is the numerator and denominator for one organisation, date and indicator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.keys import CELL_KEY
from tallypress.operators import feeds
from tallypress.vocabulary import DENOMINATOR, NUMERATOR


def build_fraction_aggregates(measure_col: str) -> list[Column]:
    """Build the ``numerator`` and ``denominator`` sum expressions. Each is null if no rows match."""
    return [
        F.sum(F.when(F.col(measure_col) == measure, F.col("value"))).alias(
            measure.lower()
        )
        for measure in (NUMERATOR, DENOMINATOR)
    ]


def aggregate_legacy_cells(legacy_feed_df: DataFrame) -> DataFrame:
    """Aggregate a legacy feed into cells. Duplicate rows are summed, and rows with null codes are dropped."""
    non_null_df = feeds.filter_not_null(legacy_feed_df, "org_code", "ind_code", "value")
    fraction_df = non_null_df.filter(F.col("field_name").isin(NUMERATOR, DENOMINATOR))
    return feeds.filter_valid_dates(
        fraction_df.groupBy(CELL_KEY).agg(*build_fraction_aggregates("field_name"))
    )


def filter_complete_cells(cells_df: DataFrame) -> DataFrame:
    """Keep cells that have both a numerator and a denominator."""
    return feeds.filter_not_null(cells_df, "numerator", "denominator")


def with_rate(cells_df: DataFrame) -> DataFrame:
    """Add ``rate``, the numerator divided by the denominator."""
    return cells_df.withColumn("rate", F.try_divide("numerator", "denominator"))


def filter_valid_rates(cells_df: DataFrame, min_denominator: int) -> DataFrame:
    """Add ``rate`` and keep cells that meet ``min_denominator`` and have a rate between 0 and 1."""
    denominator = F.col("denominator")
    return with_rate(
        cells_df.filter(
            (denominator >= min_denominator)
            & F.col("numerator").between(0, denominator)
        )
    )
