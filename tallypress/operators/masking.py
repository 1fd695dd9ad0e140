"""Statistical disclosure control: mask counts that could reveal information about an individual.

A *group* is one organisation and indicator within a run. Its masking rule depends on the number of
distinct PCA measures the indicator has in that run, across all organisations:

* one: both measures are masked if the Denominator is below 2 and the PCA is above 0;
* several: all PCAs are masked if the Denominator is 0 and exactly one PCA has a nonzero mean, since
  everyone in the cohort is then known to share that reason;
* none: nothing is masked.

Exclusion counts are never published. Weighted counts may be fractional and are evaluated unrounded.

The data may be heavily skewed by organisation, so window functions never run over raw facts. Facts are
first aggregated per measure, which leaves each group with at most one row per dictionary code.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from tallypress.functions.numbers import percent, format_plain_decimal
from tallypress.operators.dictionaries import build_measure_dictionary, with_pca_flag
from tallypress.operators.joins import broadcast_if_small, join_lookup, equi_join
from tallypress.schemas import FRACTION
from tallypress.vocabulary import DENOMINATOR, EXCLUSION, MASK, PCA

log = logging.getLogger(__name__)

# Under the single-PCA rule, a denominator below this is too small to publish.
SMALL_DENOMINATOR_THRESHOLD = 2

NO_RULE = "none"
SINGLE = "single"
MULTIPLE = "multiple"

# Boolean column that flags exclusion counts.
EXCLUDED_COLUMN = "_excluded"


@dataclass(frozen=True)
class FactColumns:
    """Column names of a fact table. Rows with the same ``run`` column values are evaluated together."""

    organisation: str = "org_code"
    indicator: str = "ind_code"
    measure: str = "measure"
    value: str = "value"
    run: tuple[str, ...] = ("ach_date",)

    @property
    def indicator_run(self) -> list[str]:
        return [*self.run, self.indicator]

    @property
    def group(self) -> list[str]:
        return [self.organisation, *self.indicator_run]

    def is_denominator(self) -> Column:
        return F.col(self.measure).eqNullSafe(DENOMINATOR)


PER_DATE_COLUMNS = FactColumns()
POOLED_COLUMNS = FactColumns(run=())


def count_pca_measures(
    flagged_df: DataFrame, columns: FactColumns = PER_DATE_COLUMNS
) -> DataFrame:
    """Return ``pca_count`` and ``masking_rule`` per indicator and run. The input must have an ``is_pca`` column."""
    count = F.col("pca_count")
    rule = F.when(count == 0, NO_RULE).when(count == 1, SINGLE).otherwise(MULTIPLE)
    return (
        flagged_df.groupBy(columns.indicator_run)
        .agg(
            F.count_distinct(F.when(F.col("is_pca"), F.col(columns.measure))).alias(
                "pca_count"
            )
        )
        .withColumn("masking_rule", rule)
    )


def get_value_type(facts: DataFrame, columns: FactColumns) -> DataType:
    """Return the data type of the value column, raising ``TypeError`` if it is not numeric."""
    value_type = facts.select(columns.value).schema[0].dataType
    if not isinstance(value_type, NumericType):
        raise TypeError(f"Column {columns.value} must hold numbers")
    return value_type


def _to_decimal(value: Column) -> Column:
    """Cast a float to decimal via its string form, so that sums are exact and independent of row order."""
    return value.cast("string").try_cast(FRACTION)


def _aggregate_measure_totals(flagged_df: DataFrame, columns: FactColumns) -> DataFrame:
    value = F.col(columns.value)
    exact_value = (
        _to_decimal(value)
        if isinstance(get_value_type(flagged_df, columns), FloatType | DoubleType)
        else value
    )
    return flagged_df.groupBy(*columns.group, columns.measure, "is_pca").agg(
        F.count("*").alias("row_count"),
        F.try_sum(exact_value).alias("total"),
        F.try_sum(F.least(exact_value, F.lit(0))).alias("reversals"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.bool_or(value == 0).alias("has_zero"),
    )


def _evidence(columns: FactColumns) -> dict[str, Column]:
    """Return the inputs to the masking rules, as aggregate expressions over a group's measure totals."""
    is_denominator = columns.is_denominator()
    is_pca = F.col("is_pca")
    has_one_sign = (F.col("lowest") < 0) != (F.col("highest") > 0)
    return {
        "small_denominator": F.bool_or(
            is_denominator & (F.col("lowest") < SMALL_DENOMINATOR_THRESHOLD)
        ),
        "zero_denominator": F.bool_or(is_denominator & F.col("has_zero")),
        "positive_pca": F.bool_or(is_pca & (F.col("highest") > 0)),
        # A total is null on overflow, which counts as nonzero.
        "nonzero_pcas": F.count_if(
            is_pca & (has_one_sign | ~F.col("total").eqNullSafe(0))
        ),
    }


def _meets_single_pca_rule() -> Column:
    return F.col("small_denominator") & F.col("positive_pca")


def _meets_multiple_pca_rule() -> Column:
    return F.col("zero_denominator") & (F.col("nonzero_pcas") == 1)


def _is_disclosive() -> Column:
    rule = F.col("masking_rule")
    return (rule.eqNullSafe(SINGLE) & _meets_single_pca_rule()) | (
        rule.eqNullSafe(MULTIPLE) & _meets_multiple_pca_rule()
    )


def _is_small_denominator(columns: FactColumns) -> Column:
    return columns.is_denominator() & (
        F.col(columns.value) < SMALL_DENOMINATOR_THRESHOLD
    )


def get_masking_candidates(
    facts: DataFrame, metadata: DataFrame, columns: FactColumns = PER_DATE_COLUMNS
) -> DataFrame:
    """Return the distinct PCA measures per indicator and run (flagged ``is_pca``) and the groups with a small Denominator.

    Only those groups can be disclosive, so the organisation is null on all other rows. Duplicate facts have no effect.
    """
    is_small = _is_small_denominator(columns)
    organisation = F.when(is_small, F.col(columns.organisation)).alias(
        columns.organisation
    )
    flagged_df = with_pca_flag(facts, metadata, columns.measure).filter(
        is_small | F.col("is_pca")
    )
    return flagged_df.select(
        organisation, *columns.indicator_run, columns.measure, "is_pca"
    ).distinct()


def find_disclosive_groups(
    facts: DataFrame,
    metadata: DataFrame,
    columns: FactColumns = PER_DATE_COLUMNS,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Return the groups that require masking, each with its ``masking_rule``.

    If ``candidates_df`` is the result of :func:`get_masking_candidates` on the full table, ``facts`` only
    needs to contain the groups listed there.
    """
    flagged_df = with_pca_flag(facts, metadata, columns.measure)
    value = F.col(columns.value)
    is_pca = F.col("is_pca")
    # Large denominators and zero PCAs can't affect the result, so filter them out before the shuffle.
    relevant_df = flagged_df.filter(
        _is_small_denominator(columns) | (is_pca & (value != 0))
    )
    at_risk_df = (
        _aggregate_measure_totals(relevant_df, columns)
        .groupBy(columns.group)
        .agg(*(agg_expr.alias(name) for name, agg_expr in _evidence(columns).items()))
        .filter(_meets_single_pca_rule() | _meets_multiple_pca_rule())
    )
    rules_df = count_pca_measures(
        (flagged_df if candidates_df is None else candidates_df).filter(is_pca), columns
    )
    joined_df = equi_join(at_risk_df, rules_df, columns.indicator_run, nulls_match=True)
    return joined_df.filter(_is_disclosive()).select(*columns.group, "masking_rule")


def compute_masked_cells(
    facts: DataFrame, metadata: DataFrame, columns: FactColumns = PER_DATE_COLUMNS
) -> DataFrame:
    """Return one row per group and Denominator or PCA measure, with its unmasked aggregates and a ``masked`` flag.

    The aggregates are ``row_count``, ``total``, ``reversals`` (the sum of the negative values),
    ``lowest`` and ``highest``. The result is for internal use in logs and audits.
    """
    flagged_df = with_pca_flag(facts, metadata, columns.measure)
    is_pca = F.col("is_pca")
    rule_aggs = _evidence(columns)
    group_window = Window.partitionBy(columns.group)
    cells_df = _aggregate_measure_totals(
        flagged_df.filter(columns.is_denominator() | is_pca), columns
    ).withColumns(
        {name: agg_expr.over(group_window) for name, agg_expr in rule_aggs.items()}
    )
    rules_df = count_pca_measures(flagged_df.filter(is_pca), columns)
    return (
        equi_join(cells_df, rules_df, columns.indicator_run, "left", nulls_match=True)
        .fillna({"masking_rule": NO_RULE})
        .withColumn(
            "masked", _is_disclosive() & (is_pca | (F.col("masking_rule") == SINGLE))
        )
        .drop("has_zero", "pca_count", *rule_aggs)
    )


def _get_measure_roles(
    metadata: DataFrame, measure_col: str, per_entry: bool
) -> DataFrame:
    """Return the PCA and exclusion flags per dictionary entry, or per measure code if ``per_entry`` is false."""
    is_pca, is_exclusion = (
        F.col("measure_type").eqNullSafe(name) for name in (PCA, EXCLUSION)
    )
    entries_df = build_measure_dictionary(metadata)
    if per_entry:
        any_pca = F.bool_or(is_pca).over(Window.partitionBy("measure_id"))
        roles_df = entries_df.select("measure_id", any_pca, is_pca, is_exclusion)
    else:
        roles_df = entries_df.groupBy("measure_id").agg(
            F.bool_or(is_pca), F.bool_or(is_pca), F.every(is_exclusion)
        )
    return roles_df.toDF(measure_col, "_pca_code", "_pca_entry", EXCLUDED_COLUMN)


def with_measure_roles(
    facts: DataFrame, metadata: DataFrame, columns: FactColumns, per_entry: bool = True
) -> DataFrame:
    """Add ``EXCLUDED_COLUMN`` and the PCA flags that :func:`format_published_value` requires."""
    roles_df = broadcast_if_small(
        _get_measure_roles(metadata, columns.measure, per_entry)
    )
    return equi_join(facts, roles_df, [columns.measure], "left").fillna(
        False, [EXCLUDED_COLUMN]
    )


def format_published_value(
    rule: Column, columns: FactColumns, value_type: DataType
) -> Column:
    """Format a fact's value as a string for publication, masking it where required.

    Requires the columns added by :func:`with_measure_roles`. ``rule`` is the group's masking rule, or null if
    the group is not disclosive. Fractional types have at least one decimal place and never use scientific notation.
    Nulls, non-finite floats and floats of magnitude 1e20 or more fail the job, as their group can't be evaluated.
    """
    value = F.col(columns.value)
    validation = F.when(
        value.isNull(),
        F.raise_error(f"Can't mask a table in which {columns.value} is null"),
    )
    if isinstance(value_type, FloatType | DoubleType):
        error = F.raise_error(
            f"Can't mask a table in which {columns.value} is out of range"
        )
        validation = validation.when(
            F.abs(value) >= 10.0 ** (FRACTION.precision - FRACTION.scale), error
        )
    return (
        validation.when(
            (rule == SINGLE) & (columns.is_denominator() | F.col("_pca_code")), MASK
        )
        .when((rule == MULTIPLE) & F.col("_pca_entry"), MASK)
        .otherwise(
            value.cast("string")
            if isinstance(value_type, IntegralType)
            else format_plain_decimal(value)
        )
    )


def mask_small_counts(
    facts: DataFrame,
    metadata: DataFrame,
    columns: FactColumns = PER_DATE_COLUMNS,
    per_entry: bool = True,
) -> DataFrame:
    """Return publishable facts: values as strings, ``*`` where masked, and Exclusion rows dropped.

    Facts are joined to the dictionary on measure code alone, giving one row per matching entry; a fact with
    an unknown code is kept once. If ``per_entry`` is false, facts are never duplicated and are dropped only
    if all their entries are exclusions. Values may be of any numeric type; see :func:`format_published_value`.
    """
    published_value = format_published_value(
        F.col("_rule"), columns, get_value_type(facts, columns)
    )
    publishable_df = with_measure_roles(facts, metadata, columns, per_entry).filter(
        ~F.col(EXCLUDED_COLUMN)
    )
    disclosive_df = find_disclosive_groups(facts, metadata, columns).withColumnRenamed(
        "masking_rule", "_rule"
    )
    joined_df = join_lookup(
        publishable_df, disclosive_df, columns.group, "left", nulls_match=True
    )
    return joined_df.withColumn(columns.value, published_value).select(facts.columns)


def _build_report_aggregates(value: str, row_filter: Column) -> list[Column]:
    masked_rows = F.count_if(row_filter & (F.col(value) == MASK))
    total_rows = F.count_if(row_filter)
    return [
        masked_rows.alias("masked_rows"),
        total_rows.alias("total_rows"),
        percent(masked_rows, total_rows).alias("masked_percent"),
    ]


def _log_report(report: Row) -> Row:
    log.info(
        "Masked %d of %d rows (%s%%)",
        report.masked_rows,
        report.total_rows,
        report.masked_percent,
    )
    return report


def report_masking(masked_df: DataFrame, value: str = "value") -> Row:
    """Log and return a masked table's ``masked_rows``, ``total_rows`` and ``masked_percent``."""
    return _log_report(
        masked_df.agg(*_build_report_aggregates(value, F.lit(True))).first()
    )


class MaskingReport:
    """Collect the :func:`report_masking` metrics with an ``Observation`` as ``rows`` is written, avoiding an extra scan."""

    def __init__(
        self,
        masked_df: DataFrame,
        value: str = "value",
        row_filter: Column | None = None,
    ):
        self._seen = Observation()
        self.rows = masked_df.observe(
            self._seen,
            *_build_report_aggregates(
                value, F.lit(True) if row_filter is None else row_filter
            ),
        )

    def result(self) -> Row:
        """Log and return the metrics for rows matching ``row_filter``. Blocks until ``rows`` has been written."""
        return _log_report(Row(**self._seen.get))


def masking_summary(
    masked_df: DataFrame, columns: FactColumns = PER_DATE_COLUMNS
) -> DataFrame:
    """Return masking statistics per indicator, plus a grand total row with a null indicator."""
    is_masked = F.col("hidden")
    row_count = F.col("count")
    counts_df = (
        masked_df.withColumn("hidden", F.col(columns.value) == MASK)
        .groupBy(
            columns.indicator,
            "hidden",
            F.when(is_masked, F.col(columns.organisation)).alias("masked_org"),
        )
        .count()
    )
    metrics = [
        F.coalesce(F.sum(row_count), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(is_masked, row_count)), F.lit(0)).alias("masked_rows"),
        F.count_distinct("masked_org").alias("masked_orgs"),
    ]
    return (
        counts_df.groupBy(columns.indicator)
        .agg(*metrics)
        .unionByName(counts_df.agg(*metrics), allowMissingColumns=True)
        .withColumn(
            "masked_percent", percent(F.col("masked_rows"), F.col("total_rows"))
        )
    )
