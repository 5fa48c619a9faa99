"""Limit the memory usage of Python workers, which share executor memory and outlive their tasks."""

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def release_memory() -> None:
    """Return freed memory to the OS, since the allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to call :func:`release_memory` after its last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    return wrapper
