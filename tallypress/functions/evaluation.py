"""Helpers for evaluating expensive expressions only once and for naming temporary columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however many downstream filters and joins use it.

    Catalyst inlines a column's expression into every predicate it pushes down, so the same string can be
    parsed several times. It doesn't push a predicate through the generator that produces the filtered
    column, while predicates on other columns are still pushed down to the scan. Select the result as a
    top-level column; it can't be nested in another expression.
    """
    return F.explode(F.array(expression))
