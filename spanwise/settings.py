"""Spark session settings that limit the data size per task or broadcast.

These thresholds select between equivalent plans, so they affect only speed and memory usage.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: ordered operators split keys with more rows than this across multiple tasks.
MAX_KEY_ROWS = Setting("spark.spanwise.maxKeyRows", 1_000_000)

# Interval joins add a date bucket to the join key for keys with more spans than this.
MAX_KEY_SPANS = Setting("spark.spanwise.maxKeySpans", 64)

# Maximum measured size at which a join side is broadcast.
MAX_BROADCAST_BYTES = Setting("spark.spanwise.maxBroadcastBytes", 32 * 1024 * 1024)

# Stored tables up to this size are read and rewritten in full when a batch updates them.
SMALL_TABLE_BYTES = Setting("spark.spanwise.smallTableBytes", 256 * 1024 * 1024)

# Input file bytes per task for streams that sort their input.
SORT_TASK_BYTES = Setting("spark.spanwise.sortTaskBytes", 8 * 1024 * 1024)
