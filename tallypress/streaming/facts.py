"""Conform and mask facts as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress import schemas
from tallypress.operators import feeds, masking
from tallypress.operators.conform import map_current_rows, legacy_feed_to_facts
from tallypress.operators.register import filter_practices
from tallypress.operators.sieve import KeyBitmapFilter
from tallypress.schemas import COUNT, DATE, TEXT, schema
from tallypress.sizing import size_shuffle_for_tables
from tallypress.storage.buckets import ROWS_PER_BUCKET, BucketedAppendTable, BucketSpec
from tallypress.storage.scratch import materialise
from tallypress.storage.tables import AppendTable, DatePartitionedTable
from tallypress.streaming.runner import process_available_batches

UNMASKED_SCHEMA = schema(
    org_code=TEXT, ach_date=DATE, ind_code=TEXT, measure=TEXT, value=COUNT
)
MASKED_SCHEMA = schema(
    org_code=TEXT, ach_date=DATE, ind_code=TEXT, measure=TEXT, value=TEXT
)


def append_deduplicated(
    table: BucketedAppendTable, df: DataFrame, batch_no: int
) -> None:
    """Append the distinct rows that are not already in the table.

    The table serves as the deduplication state. Without a watermark, ``dropDuplicates`` would keep a second
    copy of every row in the state store indefinitely, and would send all duplicates of a row to one task.
    Only the buckets for the batch's keys are read, and only stored rows that may match the batch are shuffled.
    """
    new_df = df.distinct()
    if table.loads():
        df, row_struct = materialise(new_df, "batch"), F.struct(*df.columns)
        candidates_df, _ = KeyBitmapFilter(df, row_struct).split(
            table.read_like(df), row_struct
        )
        new_df = df.subtract(candidates_df)
    table.append(new_df, batch_no, sized_like=df)
    table.compact_if_due(but_not=batch_no)


def conform_stream(
    submissions: DataFrame,
    register: DataFrame,
    field_map: DataFrame,
    folder: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append each conformed fact to a table exactly once, even with duplicate or late deliveries."""
    bucket_spec = BucketSpec(
        ["org_code", "ind_code", "measure", "value"], rows_per_bucket
    )
    table = BucketedAppendTable(
        submissions.sparkSession, f"{folder}/conformed", schemas.CONFORMED, bucket_spec
    )

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_deduplicated(table, filter_practices(batch_df, register), batch_no)

    process_available_batches(
        map_current_rows(submissions, field_map), folder, append_batch
    )
    return table.read()


def mask_stream(old_feed: DataFrame, metadata: DataFrame, folder: str) -> DataFrame:
    """Maintain a masked, deduplicated fact table from a legacy-layout stream.

    A late row can change an indicator's rule, and with it the masking for every organisation. The unmasked
    facts are therefore stored in a separate table, and the dates affected by each batch are masked again.
    """
    spark = old_feed.sparkSession
    unmasked_table = AppendTable(
        spark, f"{folder}/unmasked", UNMASKED_SCHEMA, divided_by=["ach_date"]
    )
    masked_table = DatePartitionedTable(spark, f"{folder}/masked", MASKED_SCHEMA)

    def refresh_masked_partitions(batch_df: DataFrame, batch_no: int) -> None:
        unmasked_table.append(batch_df, batch_no)
        affected_dates = unmasked_table.dates(batch_no)
        if affected_dates:
            facts_df = unmasked_table.read_dates(affected_dates)
            with size_shuffle_for_tables(facts_df):
                masked_table.replace(
                    masking.mask_small_counts(facts_df, metadata, per_entry=False)
                )
            masked_table.compact_if_due()
        unmasked_table.compact_if_due(but_not=batch_no)

    process_available_batches(
        feeds.fill_missing_codes(legacy_feed_to_facts(old_feed)),
        folder,
        refresh_masked_partitions,
    )
    return masked_table.read()
