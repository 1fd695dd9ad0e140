"""Disclosure control queries for the legacy feed: masking, masking logs, information loss and residual risk."""

from pyspark.sql import DataFrame, SparkSession

from tallypress.keys import CELL_KEY
from tallypress.operators import masking
from tallypress.operators.pivot import pivot_means
from tallypress.queries.inputs import load_legacy_facts
from tallypress.reports import disclosure_risk, masking_effects
from tallypress.sources.tables import TableReader
from tallypress.storage.scratch import materialise

# PCA measures that become columns in the pivoted table.
PIVOTED_MEASURES = "AWAYLONG BOXFAULT COURSEFULL COURSENO DIARYNO METERNO NEWJOIN PLANNO REFITNO SHIFTEND SHOENO TALKNO".split()


def _load_facts_and_metadata(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = TableReader(spark, data_dir)
    return load_legacy_facts(tables), tables["indicator_metadata"]


def _load_facts_metadata_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        *_load_facts_and_metadata(spark, data_dir),
        TableReader(spark, data_dir)["network_members"],
    )


def mask_small_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the whole table as a single run, drop exclusion counts and log masking metrics."""
    report = masking.MaskingReport(
        masking.mask_small_counts(
            *_load_facts_and_metadata(spark, data_dir), masking.POOLED_COLUMNS
        )
    )
    masked_df = materialise(report.rows, "masked")
    report.result()
    return masked_df


def masking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and organisations masked by :func:`mask_small_counts`, per indicator and overall."""
    return masking.masking_summary(
        masking.mask_small_counts(
            *_load_facts_and_metadata(spark, data_dir), masking.POOLED_COLUMNS
        )
    )


def pca_count_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masking rule per month and indicator, flagging mismatches between the data and the dictionary."""
    return masking_effects.summarise_masking_rules(
        *_load_facts_and_metadata(spark, data_dir)
    )


def pivot_pca_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the selected PCA measures into columns of mean values per organisation, date and indicator."""
    return pivot_means(
        load_legacy_facts(TableReader(spark, data_dir)), CELL_KEY, PIVOTED_MEASURES
    )


def single_pca_masking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups masked because the denominator is small and the indicator has a single PCA."""
    return masking_effects.build_single_pca_log(
        *_load_facts_and_metadata(spark, data_dir)
    )


def multiple_pca_masking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups masked because one of several PCAs accounts for a zero denominator."""
    return masking_effects.build_multiple_pca_log(
        *_load_facts_and_metadata(spark, data_dir)
    )


def masking_information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much national totals aggregated from masked data understate the true totals."""
    return masking_effects.compute_information_loss(
        *_load_facts_and_metadata(spark, data_dir)
    )


def masking_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much more data would be masked at higher small-denominator thresholds."""
    return masking_effects.compute_threshold_sensitivity(
        *_load_facts_and_metadata(spark, data_dir)
    )


def differencing_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masked counts that could be recovered by differencing if true network totals were published."""
    return disclosure_risk.find_differencing_risks(
        *_load_facts_metadata_and_members(spark, data_dir)
    )


def neighbouring_month_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masked counts that could be inferred from the corresponding value in an adjacent month."""
    return disclosure_risk.find_adjacent_month_risks(
        *_load_facts_and_metadata(spark, data_dir)
    )


def secondary_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA counts to mask so that no organisation or network total has exactly one masked component."""
    return disclosure_risk.apply_secondary_suppression(
        *_load_facts_metadata_and_members(spark, data_dir)
    )


def masked_value_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masked counts that an attacker could narrow down to one or two possible values."""
    return disclosure_risk.filter_tightly_bounded(
        disclosure_risk.compute_masked_value_bounds(
            *_load_facts_metadata_and_members(spark, data_dir)
        )
    )
