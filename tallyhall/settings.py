"""Performance tuning settings, read from the Spark session. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: a group this small is never worth splitting, regardless of its share of the table.
HOT_GROUP_MIN_ROWS = Setting("spark.tallyhall.hotGroupMinRows", 10_000)

# Maximum number of steps per key that an ordered fold holds in memory at once.
FOLD_CHUNK_STEPS = Setting("spark.tallyhall.foldChunkSteps", 2_048)

# Approximate number of rows per task when counting rows by key.
KEY_COUNT_TASK_ROWS = Setting("spark.tallyhall.keyCountTaskRows", 500_000)

# Number of mix slots scheduled per range; ranges are larger when there are many sources.
MIX_RANGE_SLOTS = Setting("spark.tallyhall.mixRangeSlots", 10_000)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
