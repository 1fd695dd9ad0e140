"""Publish, backfill and refresh the stored multi-month release."""

import logging
from collections.abc import Iterator
from datetime import date, datetime
from itertools import batched, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallypress import schemas
from tallypress.operators import feeds
from tallypress.plans.release import Lookups, release_rows
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.scratch import materialise, step_scratch
from tallypress.storage.tables import DatePartitionedTable
from tallypress.vocabulary import MASK, NEW, OLD

log = logging.getLogger(__name__)

# The published columns, plus the layout of each date's source feed.
EDITION_SCHEMA = StructType([*schemas.RELEASE, StructField("layout", schemas.TEXT)])


def open_editions_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table that holds the current edition of every published date."""
    return DatePartitionedTable(spark, path, EDITION_SCHEMA)


def _build_edition(feed: DataFrame, lookups: Lookups, dates: list[date]) -> DataFrame:
    return release_rows(feeds.filter_by_dates(feed, dates), lookups).withColumn(
        "layout", F.lit(feeds.detect_layout(feed))
    )


def backfill(
    submissions: DataFrame,
    legacy: DataFrame,
    lookups: Lookups,
    editions: DatePartitionedTable,
    dates_per_step: int = 12,
    max_steps: int | None = None,
) -> int:
    """Publish every date that is not yet committed, and return the number of steps run.

    A date is sourced from the new feed if that yields any rows for it, otherwise from the legacy feed.
    Each step commits its dates together once their output is complete, so the job can safely be
    restarted after being killed or stopping at ``max_steps``.
    """

    def run_steps() -> Iterator[tuple[date, ...]]:
        feed_dates = {
            NEW: feeds.collect_reporting_dates(submissions),
            OLD: feeds.collect_reporting_dates(legacy),
        }
        for layout, feed in ((NEW, submissions), (OLD, legacy)):
            pending_dates = sorted(set(feed_dates[layout]) - set(editions.dates()))
            for batch_dates in batched(pending_dates, dates_per_step):
                # Commit dates with no rows too, unless the legacy feed may still supply them.
                dates_to_commit = (
                    batch_dates
                    if layout == OLD
                    else set(batch_dates) - set(feed_dates[OLD])
                )
                with step_scratch():
                    editions.replace(
                        _build_edition(feed, lookups, list(batch_dates)),
                        dates_to_commit,
                    )
                log.info(
                    "Backfilled %s to %s from the %s feed",
                    batch_dates[0],
                    batch_dates[-1],
                    layout,
                )
                yield batch_dates

    return sum(1 for _ in islice(run_steps(), max_steps))


def summarise_editions(editions: DatePartitionedTable) -> DataFrame:
    """Return the source feed and the row, masked row and practice counts for each published date."""
    return (
        editions.read()
        .groupBy("ach_date", "layout")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value") == MASK).alias("masked_count"),
            F.count_distinct("practice_code").alias("practice_count"),
        )
    )


def _is_before_cut_off(cut_off: datetime) -> Column:
    """Return whether a row was sent before the cut-off. Rows with an unparseable sent time count as late."""
    return F.coalesce(F.col("sent_at") < cut_off, F.lit(False))


def filter_sent_before(submissions: DataFrame, cut_off: datetime) -> DataFrame:
    """Keep the submissions sent before the cut-off."""
    return (
        feeds.with_sent_time(submissions)
        .filter(_is_before_cut_off(cut_off))
        .drop("sent_at")
    )


def publish_edition(
    feed: DataFrame, lookups: Lookups, editions: DatePartitionedTable
) -> None:
    """Write the release for every date for which the feed yields rows."""
    editions.replace(
        release_rows(feed, lookups).withColumn(
            "layout", F.lit(feeds.detect_layout(feed))
        )
    )


def republish(
    submissions: DataFrame,
    lookups: Lookups,
    editions: DatePartitionedTable,
    cut_off: datetime,
) -> DataFrame:
    """Refresh an edition published at ``cut_off`` with late-arriving submissions, and return the diff.

    Only dates with late submissions are recomputed, each in full, since one late row can change the
    masking of every practice. Only new or changed dates are written. The diff covers previously
    published dates and contains each row whose number of occurrences changed.
    """
    late_df = feeds.with_sent_time(feeds.filter_current_rows(submissions)).filter(
        ~_is_before_cut_off(cut_off)
    )
    affected_dates = feeds.collect_reporting_dates(late_df)
    before_df = editions.read(affected_dates)
    after_df = _build_edition(submissions, lookups, affected_dates)
    published_dates = feeds.collect_reporting_dates(before_df)

    is_revised = F.col("revised")
    with size_shuffle_for_tables(before_df, after_df):
        changes_df = materialise(
            before_df.withColumn("revised", F.lit(False))
            .unionByName(
                feeds.filter_by_dates(after_df, published_dates).withColumn(
                    "revised", F.lit(True)
                )
            )
            .groupBy(schemas.RELEASE.names)
            .agg(
                F.count_if(~is_revised).alias("copies_before"),
                F.count_if(is_revised).alias("copies_after"),
            )
            .filter(F.col("copies_before") != F.col("copies_after")),
            "changes",
        )
    changed_dates = feeds.collect_reporting_dates(changes_df)
    new_dates = sorted(set(affected_dates) - set(published_dates))
    if changed_dates or new_dates:
        editions.replace(
            feeds.filter_by_dates(after_df, [*changed_dates, *new_dates]), changed_dates
        )
    log.info(
        "Reissued %d of %d published dates that had late submissions",
        len(changed_dates),
        len(published_dates),
    )
    return changes_df
