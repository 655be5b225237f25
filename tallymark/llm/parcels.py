"""Pack many small records into array columns for shuffling, with one row per target bucket."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tallymark.llm.arrays import flatten_lists, list_array
from tallymark.settings import get_parallelism

# Each task processes several buckets sequentially, which reduces skew between tasks.
_BUCKETS_PER_TASK = 4


def bucket_count(spark: SparkSession, num_records: int, bucket_size: int) -> int:
    """Return a bucket count that keeps each within ``bucket_size`` records and uses all cores."""
    return max(
        math.ceil(num_records / bucket_size), _BUCKETS_PER_TASK * get_parallelism(spark)
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to a bucket by its high 32 bits, preserving sort order."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def task_count(spark: SparkSession, buckets: int) -> int:
    """Return the number of tasks to use for the given number of buckets."""
    return max(math.ceil(buckets / _BUCKETS_PER_TASK), get_parallelism(spark))


def group_by_bucket(df: DataFrame, key: str, buckets: int) -> GroupedData:
    """Group ``df`` by the bucket id column ``key``, assigning buckets to partitions round-robin."""
    keyed_df = df.withColumn(key, df[key].cast("int"))
    return keyed_df.repartitionById(task_count(df.sparkSession, buckets), key).groupBy(
        key
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def pack(key: str, buckets: np.ndarray, **fields: np.ndarray) -> dict[str, pa.Array]:
    """Pack ``fields`` into list columns, with one row per run of equal ``buckets`` values."""
    offsets = run_offsets(buckets)
    list_columns = {
        name: list_array(values, offsets) for name, values in fields.items()
    }
    return {key: pa.array(buckets[offsets[:-1]]), **list_columns}


def unpack(table: pa.Table, field: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a packed list column, returning its values and row offsets."""
    return flatten_lists(table[field].combine_chunks())
