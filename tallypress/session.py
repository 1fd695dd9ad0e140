"""SparkSession helpers for the CLI and local development. The library itself works with any session."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Checkpoints may contain unmasked counts, so have Spark delete them once they are no longer referenced.
CHECKPOINT_CLEANUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}

# Maps (session, config key) to (original value, reference count) for each active override.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_OVERRIDES_LOCK = threading.Lock()


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    Multiple threads may set the same value concurrently; the last one to exit restores the original.
    """
    with _OVERRIDES_LOCK:
        original_value, ref_count = _active_overrides.get(
            (spark, key), (spark.conf.get(key, None), 0)
        )
        _active_overrides[spark, key] = original_value, ref_count + 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            original_value, ref_count = _active_overrides.pop((spark, key))
            if ref_count > 1:
                _active_overrides[spark, key] = original_value, ref_count - 1
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``10m``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def get_cluster_session(app_name: str = "tallypress") -> SparkSession:
    """Return the session configured by ``spark-submit``, using the cluster's master, memory and partition settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=CHECKPOINT_CLEANUP_CONF)
        .getOrCreate()
    )


def get_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for tables of a few million rows."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single release generates more classes than fit in the default codegen cache of 100 entries.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        # A few megabytes of Parquet hold a million fact rows, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallypress")
    return builder.config(
        map=CHECKPOINT_CLEANUP_CONF | defaults | (settings or {})
    ).getOrCreate()
