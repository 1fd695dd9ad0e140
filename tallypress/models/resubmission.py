"""Predict the risk that a version of a return will be superseded, so its figures can be marked provisional."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.dates import to_utc_date
from tallypress.keys import FIELD_KEY, SENDER_RETURN_KEY, SUBMIT_TIME_COLS
from tallypress.operators import feeds
from tallypress.storage.scratch import materialise
from tallypress.vocabulary import SUPERSEDED

VERSION_KEY = [*SENDER_RETURN_KEY, "sent_at"]

# Risk is non-linear in these ratios, so each threshold becomes a separate binary feature.
COVERAGE_SPLITS = (0.2, 0.5, 0.75, 0.85, 0.95)
ZERO_SHARE_SPLITS = (0.25, 0.35, 0.5, 0.9)


def _summarise_versions(submissions_df: DataFrame) -> DataFrame:
    versions_df = (
        feeds.filter_not_null(submissions_df, *SENDER_RETURN_KEY)
        .groupBy(*SENDER_RETURN_KEY, *SUBMIT_TIME_COLS)
        .agg(
            F.bool_or(F.col("last_submission").eqNullSafe(SUPERSEDED)).alias(
                "superseded"
            ),
            (
                F.count_if(F.col("default_values_used").isin("Some", "All"))
                / F.count("*")
            ).alias("default_share"),
            (F.count_if(F.col("value") == 0) / F.count("*")).alias("zero_share"),
            F.approx_count_distinct(F.xxhash64(*FIELD_KEY)).alias("fields"),
        )
    )
    return feeds.filter_valid_sent_times(feeds.filter_valid_dates(versions_df))


def _features(median_field_count: float) -> list[Column]:
    """Build the feature columns from the version itself, to avoid data leakage from later versions."""
    delay_days = F.date_diff(to_utc_date(F.col("sent_at")), "ach_date")
    features = [
        F.col("default_share"),
        F.log1p(F.greatest(delay_days, F.lit(0))),
        *(
            F.col("fields") < threshold * median_field_count
            for threshold in COVERAGE_SPLITS
        ),
        *(F.col("zero_share") > threshold for threshold in ZERO_SHARE_SPLITS),
    ]
    return [feature.cast("double") for feature in features]


def score_resubmission_risk(
    submissions_df: DataFrame, first_scored_date: date
) -> DataFrame:
    """Score versions from ``first_scored_date`` onwards with a logistic regression trained on earlier ones.

    ``superseded`` is the actual outcome, included for evaluation. If the training data doesn't contain
    both classes, no model is fitted and every version gets the smoothed base rate as its risk.
    """
    versions_df = materialise(_summarise_versions(submissions_df), "versions")
    is_training = F.col("ach_date") < first_scored_date
    train_df = versions_df.filter(is_training)
    scoring_df = versions_df.filter(~is_training)
    train_count, superseded_count, median_field_count = train_df.agg(
        F.count("*"), F.count_if("superseded"), F.median("fields")
    ).first()
    if superseded_count in (0, train_count):
        return scoring_df.select(
            *VERSION_KEY,
            "superseded",
            F.lit((superseded_count + 1) / (train_count + 2)).alias("risk")
        )

    features = _features(median_field_count)
    labelled_df = train_df.select(
        array_to_vector(F.array(*features)), F.col("superseded").cast("double")
    )
    model = LogisticRegression(regParam=1e-3).fit(labelled_df.toDF("features", "label"))
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return scoring_df.select(
        *VERSION_KEY, "superseded", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )
