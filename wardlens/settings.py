"""Performance tuning settings read from the Spark session configuration. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Groups with at least this many rows are treated as skewed and sorted across multiple tasks.
HOT_GROUP_ROWS = Setting("spark.wardlens.hotGroupRows", 100_000)

# Target number of parent table keys per task in the foreign key check.
KEYS_PER_TASK = Setting("spark.wardlens.keysPerTask", 250_000)

# Number of tables a batch job writes concurrently.
CONCURRENT_WRITES = Setting("spark.wardlens.concurrentWrites", 6)

# Number of micro-batches a live table accumulates before compacting their changes.
BATCHES_PER_COMPACTION = Setting("spark.wardlens.batchesPerCompaction", 20)

# A live table is rewritten as a new snapshot once its changes reach this percentage of its size in bytes.
SNAPSHOT_PERCENT = Setting("spark.wardlens.snapshotPercent", 10)

# Maximum number of rows (two longs each) that a Bloom filter broadcasts.
BLOOM_FILTER_SLOTS = Setting("spark.wardlens.sieveSlots", 1 << 20)
