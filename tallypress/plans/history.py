"""Merge the legacy and new feeds into one fact history, and export it in sorted order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.keys import RETURN_KEY
from tallypress.operators.conform import legacy_feed_to_facts, to_facts
from tallypress.operators.joins import join_lookup
from tallypress.operators.ordering import with_global_row_number
from tallypress.sizing import size_shuffle_for_tables
from tallypress.sources.csv_files import DIALECT
from tallypress.storage.scratch import materialise
from tallypress.storage.tables import DatePartitionedTable
from tallypress.vocabulary import NEW, OLD

# Spark pads part numbers to five digits, so more files than this wouldn't sort by name.
MAX_EXPORT_FILES = 100_000


def merge_feeds(
    submissions: DataFrame,
    legacy: DataFrame,
    register: DataFrame,
    field_map: DataFrame,
    path: str,
) -> DataFrame:
    """Write the facts from both feeds to one table partitioned by reporting date, and return that table.

    If a return is in both feeds, the new version fully replaces the legacy one, so no return mixes layouts.
    """
    with size_shuffle_for_tables(submissions, legacy):
        new_facts_df = materialise(to_facts(submissions, register, field_map), "facts")
        legacy_facts_df = join_lookup(
            legacy_feed_to_facts(legacy),
            new_facts_df.select(RETURN_KEY).distinct(),
            RETURN_KEY,
            "left_anti",
        )
        history_df = (
            new_facts_df.withColumn("layout", F.lit(NEW))
            .unionByName(legacy_facts_df.withColumn("layout", F.lit(OLD)))
            .withColumnRenamed("org_code", "practice_code")
        )
        table = DatePartitionedTable(submissions.sparkSession, path, history_df.schema)
        table.replace(history_df)
    return table.read()


def export_sorted(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Sort rows by all columns, number them, and write CSV files whose names follow the sort order.

    ``files`` defaults to the number of shuffle partitions. Returns the numbered rows.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if files > MAX_EXPORT_FILES:
        raise ValueError(
            f"{files} files wouldn't sort by name; ask for at most {MAX_EXPORT_FILES}"
        )
    numbered_df = with_global_row_number(df, files)
    numbered_df.write.options(**DIALECT).csv(path)
    return numbered_df
