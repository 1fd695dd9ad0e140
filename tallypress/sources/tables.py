"""Readers for the input tables, stored as ``<name>.parquet`` in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallypress import schemas

TABLE_SCHEMAS = {
    "submissions": schemas.NEW_LAYOUT,
    "legacy_submissions": schemas.OLD_LAYOUT,
    "drop_files": schemas.DROP_FILES,
    "org_register": schemas.ORG_REGISTER,
    "field_map": schemas.FIELD_MAP,
    "indicator_metadata": schemas.INDICATOR_METADATA,
    "check_history": schemas.CHECK_HISTORY,
    "removal_rules": schemas.REMOVAL_RULES,
    "network_members": schemas.NETWORK_MEMBERS,
    "code_history": schemas.CODE_HISTORY,
}

# Cap the micro-batch size so that progress is checkpointed while a large backlog is processed.
FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamReader:
    """Create a file stream reader.

    Overrides ``maxFileAge``, because by default Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class TableReader:
    """Reads tables from a folder using their declared schemas, e.g. ``tables["submissions"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables and return them in the same order."""
        return [self[name] for name in names]

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream that processes each file once, in arrival order."""
        reader = create_file_stream_reader(
            self.spark, TABLE_SCHEMAS[name], files_per_batch
        )
        # Use a glob because a plain path must be a folder, and a table may be a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
