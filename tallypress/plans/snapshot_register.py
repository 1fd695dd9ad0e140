"""Build the versioned (SCD Type 2) organisation register for publishers who only receive full snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallypress import schemas
from tallypress.functions.dates import date_literal
from tallypress.storage.tables import AppendTable

# Organisation attributes in a snapshot. A change in any of these starts a new version.
TRACKED_COLUMNS = ["code", "name", "prescribing_setting", "open_date", "close_date"]

_VERSIONS_SCHEMA = StructType(
    [*schemas.ORG_REGISTER, StructField("is_open", BooleanType())]
)


class SnapshotRegister:
    """Stores one version per combination of tracked values and run of consecutive snapshots containing it.

    Each load atomically writes the versions that are open after it and those that it closed.
    It reads only the previously open versions, so its cost doesn't grow with the register's history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _VERSIONS_SCHEMA, divided_by=["is_open"])

    def load(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Merge a full snapshot: open versions for new rows, and close missing ones as of the previous day.

        Comparison is exact and null-safe, and duplicate rows are ignored. An already loaded date is skipped.
        Any other date before the latest load raises ``ValueError``, because later versions would depend on it.
        """
        loaded_dates = self._table.loads()
        if snapshot_date.isoformat() in loaded_dates:
            return
        if loaded_dates and snapshot_date.isoformat() < loaded_dates[-1]:
            raise ValueError(
                f"The list of {snapshot_date} can't follow that of {loaded_dates[-1]}"
            )

        new_version_cols = {
            "record_start_date": date_literal(snapshot_date),
            "is_open": F.lit(True),
        }
        previous_df = (
            self._open_versions()
            .drop("record_end_date")
            .withColumn("is_open", F.lit(False))
        )
        versions_df = (
            previous_df.unionByName(
                snapshot.select(TRACKED_COLUMNS).withColumns(new_version_cols)
            )
            .groupBy(TRACKED_COLUMNS)
            .agg(
                F.min("record_start_date").alias("record_start_date"),
                F.bool_or("is_open").alias("is_open"),
            )
            .withColumn(
                "record_end_date",
                F.when(
                    ~F.col("is_open"), date_literal(snapshot_date - timedelta(days=1))
                ),
            )
        )
        self._table.append(versions_df.to(_VERSIONS_SCHEMA), snapshot_date.isoformat())

    def _open_versions(self) -> DataFrame:
        return self._table.read_loads(self._table.loads()[-1:]).filter("is_open")

    def read(self) -> DataFrame:
        """Return the register in the schema a release expects. As of each snapshot date, it reproduces that snapshot."""
        return (
            self._table.read()
            .filter("NOT is_open")
            .union(self._open_versions())
            .drop("is_open")
        )
