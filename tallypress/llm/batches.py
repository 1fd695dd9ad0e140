"""Run vectorised code over a column in size-bounded chunks. Only that column is sent from the JVM to Python."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallypress.functions.evaluation import evaluate_once
from tallypress.llm.columns import text_or_empty, with_struct_fields

# Target chunk size, chosen so that intermediate arrays fit in the CPU cache. A single long value may exceed it.
CHUNK_BYTES = 1 << 18

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Takes a chunk of the input column and returns one array of the same length per output column.
BatchProcessor = Callable[[pa.Array], Sequence]


def prepare_session(spark: SparkSession) -> None:
    """Pickle this package by value so it ships with tasks, and cap the Arrow batch size unless already configured."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def cache_per_process[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Wrap ``factory`` so each Python worker caches its result across tasks. ``factory`` must be of bounded size."""
    prepare_session(spark)
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        cache = broadcast_cache.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["recipe"])()
        return cache["result"]

    return get_or_create


def release_unused_memory() -> None:
    """Return freed memory to the OS. A reused Python worker's allocators would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sanitize_utf8(col_name: str) -> Column:
    """Make a text column decodable in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def iter_chunks(values: pa.Array, piece_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array of strings or lists into consecutive chunks. The array must not contain nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).to_numpy()
    # Add a fixed per-row overhead for the output, so that long runs of empty values are split too.
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths + 64, dtype=np.int64) // piece_bytes))
        + 1
    )
    return (
        values.slice(start, end - start)
        for start, end in pairwise([0, *split_points, len(values)])
        if end > start
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    processor_factory: Callable[[], BatchProcessor],
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed from ``input_col`` by one processor per task."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = processor_factory()

        def process_chunk(chunk: pa.Array) -> pa.Array:
            columns = [
                pa.array(column, field.type)
                for column, field in zip(processor(chunk), fields, strict=True)
            ]
            return pa.StructArray.from_arrays(columns, fields=fields)

        for batch in batches:
            yield pa.concat_arrays(
                [
                    pa.array([], pa.struct(fields)),
                    *map(process_chunk, iter_chunks(batch, piece_bytes)),
                ]
            )

    return with_struct_fields(df, evaluate_once(compute(input_col)))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array over ``values``, split at the given element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array without nulls into values and offsets; the inverse of :func:`to_binary_array`."""
    large_array = array.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offset_buffer, data = large_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(
            data or b"", dtype, (offsets[-1] - offsets[0]) // itemsize, offsets[0]
        ),
        (offsets - offsets[0]) // itemsize,
    )
