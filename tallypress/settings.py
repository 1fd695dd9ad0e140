"""Release configuration. See ``release.example.toml`` for all available options."""

import tomllib
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tallypress import schemas
from tallypress.functions.naming import DEFAULT_PREFIX
from tallypress.operators.removal import rules_from_lists
from tallypress.plans.release import Lookups, Run
from tallypress.sources import csv_files
from tallypress.sources.register import conform_to_register_schema, read_register_jdbc


@dataclass(frozen=True)
class Settings:
    """Parsed release settings. Missing or misspelt keys raise an error, so withdrawals are never silently ignored."""

    root: str
    field_map: str
    metadata: str
    register: dict[str, Any]
    live: bool = False
    by_date: bool = False
    fractional: bool = False
    prefix: str = DEFAULT_PREFIX
    metadata_encoding: str = csv_files.UTF_8
    field_map_encoding: str = csv_files.UTF_8
    metadata_headings: dict[str, str] = field(default_factory=dict)
    field_map_headings: dict[str, str] = field(default_factory=dict)
    withdraw: dict[str, list] = field(default_factory=dict)
    earlier_checks: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for flag in ("live", "by_date", "fractional"):
            if not isinstance(getattr(self, flag), bool):
                raise TypeError(f"{flag} must be true or false, without quotes")

    @classmethod
    def read(cls, path: str) -> Self:
        """Load settings from a TOML file."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def run(self, run_date: date) -> Run:
        """Build the :class:`Run` for the given date."""
        return Run(self.root, run_date, self.live, self.prefix)

    def lookups(self, spark: SparkSession) -> Lookups:
        """Load the configured lookup tables. Paths that don't end in ``.csv`` are read as Parquet."""

        def read_table(
            path: str, read_csv, header_map: dict[str, str], required_columns: list[str]
        ) -> DataFrame:
            if path.lower().endswith(".csv"):
                return read_csv(spark, path, header_map)
            # Select by name so that a missing column raises an error instead of being filled with nulls.
            df = spark.read.parquet(path).withColumnsRenamed(
                {header: name for name, header in header_map.items()}
            )
            return df.select(
                *(df[name].cast("string").alias(name) for name in required_columns)
            )

        read_field_map = partial(
            csv_files.read_field_map, encoding=self.field_map_encoding
        )
        read_metadata = partial(
            csv_files.read_metadata, encoding=self.metadata_encoding
        )
        return Lookups(
            register=self._register(spark),
            field_map=read_table(
                self.field_map,
                read_field_map,
                self.field_map_headings,
                schemas.FIELD_MAP.names,
            ),
            metadata=read_table(
                self.metadata,
                read_metadata,
                self.metadata_headings,
                csv_files.NEEDED_METADATA,
            ),
            removal_rules=rules_from_lists(spark, **self.withdraw),
            earlier_checks=(
                csv_files.read_check_history(spark, self.earlier_checks)
                if self.earlier_checks
                else None
            ),
        )

    def _register(self, spark: SparkSession) -> DataFrame:
        column_map = self.register.get("columns")
        if "jdbc" in self.register:
            return read_register_jdbc(spark, self.register["jdbc"], column_map)
        return conform_to_register_schema(
            spark.read.parquet(self.register["path"]), column_map
        )
