"""Size thresholds for choosing physical execution strategies. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, even on a cluster that is still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


# Maximum size, in bytes, of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.tallymark.broadcastBytes", 32 * 2**20)

# Row count above which a join key is treated as skewed and spread over several tasks.
HOT_KEY_ROWS = Setting("spark.tallymark.hotKeyRows", 100_000)

# Number of two-hop paths through one user above which they are no longer enumerated.
HUB_PATHS = Setting("spark.tallymark.hubPaths", 10_000_000)

# Number of two-hop paths per bucket, counted together in one task's memory.
BUCKET_PATHS = Setting("spark.tallymark.bucketPaths", 250_000)

# Number of graph edges that one task traverses locally between shuffles.
REGION_LINKS = Setting("spark.tallymark.regionLinks", 2_000_000)

# Number of graph edges that one task holds as arrays during message passing.
BLOCK_LINKS = Setting("spark.tallymark.blockLinks", 4_000_000)

# File size, in bytes, above which a multiline CSV is split across tasks.
CSV_FILE_BYTES = Setting("spark.tallymark.csvFileBytes", 128 * 2**20)
