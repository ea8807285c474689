"""Helpers for running array kernels in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm.kernels.ragged import iter_slices

Tool = TypeVar("Tool")

# Small enough for a kernel's working arrays to fit in the CPU cache.
_SLICE_BYTES = 512 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small byte limit on Arrow batches unless the session already configures one.

    Spark's default suits narrow rows. A text batch of that size is held in several copies, in JVM
    off-heap memory and in the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF and return the result column.

    Batches are processed in small slices sized by the first column, which must be string or binary.
    Only ``columns`` leave the JVM, so other columns add no overhead and cannot cause conflicts.
    """

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0], _SLICE_BYTES)
        return pa.concat_arrays(
            [kernel(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply_in_slices, result_type)(*columns)


def apply_text_kernel_streaming(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    slice_bytes: int,
) -> Column:
    """Like :func:`apply_text_kernel`, but for kernels whose output is larger than their input.

    Results are streamed per slice, so neither the worker nor the JVM buffers a full batch of output.
    """

    def stream_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                kernel(batch[row_slice])
                for row_slice in iter_slices(batch, slice_bytes)
            )
            # Workers are reused and would otherwise retain their peak allocation in later jobs.
            pa.default_memory_pool().release_unused()

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(stream_slices, result_type)(text)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    The cache persists across tasks. ``args`` is broadcast, so it must not grow with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["data"])
        return cache["tool"]

    return get_resource
