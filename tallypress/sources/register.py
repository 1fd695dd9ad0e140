"""Read the organisation register from an externally managed source, such as a database table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress import schemas


def conform_to_register_schema(
    df: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, cast and rename columns to match the register schema.

    ``column_map`` maps register column names to source column names where they differ.
    """
    source_names = column_map or {}
    columns = [
        F.col(source_names.get(field.name, field.name)).cast(field.dataType)
        for field in schemas.ORG_REGISTER
    ]
    return df.select(columns).toDF(*schemas.ORG_REGISTER.names)


def read_register_jdbc(
    spark: SparkSession,
    options: Mapping[str, str],
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the register over JDBC. ``options`` are Spark JDBC options: ``url``, ``dbtable``, ``partitionColumn``, etc.

    Spark pushes column pruning and filters down to the database for each query.
    """
    return conform_to_register_schema(
        spark.read.format("jdbc").options(**options).load(), column_map
    )
