"""Dry-run impact analysis of proposed metadata changes on a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.keys import CELL_KEY, PEER_KEY
from tallypress.operators import feeds, masking
from tallypress.operators.removal import remove_withdrawn
from tallypress.sources.csv_files import read_metadata
from tallypress.vocabulary import MASK

# In ascending precedence: a cell takes the highest state among its rows.
VISIBILITY_STATES = ["absent", "visible", "masked"]


def compute_change_impact(
    facts_df: DataFrame,
    current_metadata_df: DataFrame,
    proposed_metadata_df: DataFrame,
    removal_rules_df: DataFrame,
) -> DataFrame:
    """Count practices whose value changes visibility, by date, indicator, measure and before/after state.

    Both releases are computed in full, because editing one measure can change its indicator's masking rule
    and so affect other measures. The register is not needed, as joining names only duplicates rows. Nothing is published.
    """

    def compute_visibility(metadata_df: DataFrame, state_col: str) -> DataFrame:
        release_df = remove_withdrawn(
            masking.mask_small_counts(feeds.fill_missing_codes(facts_df), metadata_df),
            removal_rules_df,
        )
        state_index = F.when(
            F.col("value") == MASK, VISIBILITY_STATES.index("masked")
        ).otherwise(VISIBILITY_STATES.index("visible"))
        return release_df.select(*CELL_KEY, "measure", state_index.alias(state_col))

    state_cols = ["state_before", "state_after"]
    return (
        compute_visibility(current_metadata_df, "state_before")
        .unionByName(
            compute_visibility(proposed_metadata_df, "state_after"),
            allowMissingColumns=True,
        )
        .groupBy(*CELL_KEY, "measure")
        .agg(
            *(
                F.lit(VISIBILITY_STATES)[F.coalesce(F.max(state_col), F.lit(0))].alias(
                    state_col
                )
                for state_col in state_cols
            )
        )
        .filter(F.col("state_before") != F.col("state_after"))
        .groupBy(*PEER_KEY, "measure", *state_cols)
        .agg(F.count("*").alias("practice_count"))
    )


def compute_csv_change_impact(
    facts_df: DataFrame,
    current_metadata_df: DataFrame,
    csv_path: str,
    removal_rules_df: DataFrame,
    header_map: dict[str, str] | None = None,
) -> DataFrame:
    """Run :func:`compute_change_impact` on a metadata CSV read by header name. Fails fast if a header is missing."""
    return compute_change_impact(
        facts_df,
        current_metadata_df,
        read_metadata(facts_df.sparkSession, csv_path, header_map),
        removal_rules_df,
    )
