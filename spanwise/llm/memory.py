"""Utilities to keep the off-heap memory usage of Python workers low and stable."""

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB, unless the session already configures a size.

    Several copies of each batch are held off-heap, and Spark's default is 32 times as large.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, "2m")


def release_free_memory() -> None:
    """Release unused Arrow and malloc memory to the OS so reused workers don't accumulate it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
