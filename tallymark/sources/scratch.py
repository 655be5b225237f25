"""Intermediate tables written to shared storage so that they survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymark.settings import is_local
from tallymark.sources.folders import ManagedFolder

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    df: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def release(self) -> None:
        """Free the storage; ``df`` cannot be read afterwards."""
        self.folder.remove()


def snapshot(
    df: DataFrame, replacing: Snapshot | None = None, **metrics: Column
) -> Snapshot:
    """Materialize ``df`` and truncate its lineage, aggregating ``metrics`` in the same pass.

    Unlike a checkpoint, a Parquet table gives the optimizer its true size and can be released.
    ``replacing`` is the previous iteration's snapshot, which is released once this one is written.
    """
    spark = df.sparkSession
    folder = _create_scratch_folder(spark, "snapshot")
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    observed_df = df.observe(observation, F.count("*").alias("_rows"), *metric_cols)
    observed_df.write.options(**_NO_SUCCESS_FILE).parquet(folder.path)
    if replacing:
        replacing.release()
    metric_values = dict(observation.get)
    stored_df = spark.read.schema(df.schema).parquet(folder.path)
    return Snapshot(stored_df, metric_values.pop("_rows"), metric_values, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every snapshot and default output folder created within the scope.

    A job's lazy result may still read its last snapshots, so write or collect it inside the scope.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch folder with a snapshot's lifetime."""
    return out_dir or _create_scratch_folder(spark, label).path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), label)
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    return folder


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallymark-", ignore_cleanup_errors=True)
