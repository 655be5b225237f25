"""Write streams to stored tables and run multiple streaming queries as one job."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_millis
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymark.settings import get_parallelism
from tallymark.sources import faults
from tallymark.sources.scratch import scratch_scope
from tallymark.sources.stored_table import StoredTable

# State grows with key cardinality, so keep it on disk and upload only the changelog per batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With one open writer per partition of an appended table, tasks can skip sorting their rows.
_WRITER_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_POLL_SECONDS = 0.05

BatchCallback = Callable[[DataFrame], None]


class StreamJob:
    """Manages the sinks of a streaming job, each in a directory named after it under ``out_dir``.

    A sink's optional ``after_batch`` callback receives the full stored table after each batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark, self._out_dir = spark, out_dir
        self._writers: dict[str, DataStreamWriter] = {}
        self._stored: dict[str, StoredTable] = {}

    def keep_current(
        self,
        name: str,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        after_batch: BatchCallback | None = None,
    ) -> StoredTable:
        """Upsert a streaming aggregate into a stored table by key, writing only changed rows.

        Rows hold totals rather than increments, so replaying a batch is idempotent.
        """
        table = StoredTable(
            self._spark, self._path(name), aggregate_df.schema, keys=keys
        )
        writer = aggregate_df.writeStream.outputMode("update")
        self._writers[name] = writer.foreachBatch(
            _make_batch_handler(table, table.merge, after_batch)
        )
        return table

    def keep_tallies(
        self,
        name: str,
        aggregate_df: DataFrame,
        key: str,
        on_change: BatchCallback | None = None,
    ) -> StoredTable:
        """Like :meth:`keep_current`, for an aggregate that also counts malformed lines by error.

        Malformed lines go to the ``rejected`` table, so the source is read and parsed only once.
        ``on_change`` is called with each batch's changed rows after they are written.
        """

        def filter_valid(df: DataFrame) -> DataFrame:
            return df.filter(~faults.has_parse_error()).drop("fault", "n")

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                updates = faults.materialize_aggregate(batch_df)
                table.merge(filter_valid(updates.df))
                if updates.metrics["faults"]:
                    rejected_table.merge(
                        faults.get_rejected_lines(updates.df, ["line_no"])
                    )
                if on_change:
                    on_change(filter_valid(updates.df))

        table = StoredTable(
            self._spark, self._path(name), filter_valid(aggregate_df).schema, keys=[key]
        )
        rejected_table = StoredTable(
            self._spark, self._path("rejected"), keys=["line_no", "raw_line"]
        )
        self._writers[name] = aggregate_df.writeStream.outputMode(
            "update"
        ).foreachBatch(process_batch)
        return table

    def publish(
        self,
        name: str,
        aggregate_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        after_batch: BatchCallback | None = None,
    ) -> StoredTable:
        """After each batch, apply ``transform`` to a small, complete aggregate and store the result."""
        table = StoredTable(
            self._spark, self._path(name), transform(aggregate_df).schema
        )
        handler = _make_batch_handler(
            table, lambda batch_df: table.replace(transform(batch_df)), after_batch
        )
        self._writers[name] = aggregate_df.writeStream.outputMode(
            "complete"
        ).foreachBatch(handler)
        return table

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Append ``stream_df`` to a Parquet table exactly once, and return the table's path."""
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        self._writers[name] = writer.option("path", self._path(name))
        return self._path(name)

    def handle_batches(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each batch and its ID; the last batch may be replayed on restart."""
        self._writers[name] = stream_df.writeStream.foreachBatch(handler)

    def table(self, name: str, schema: StructType | str) -> StoredTable:
        """Return the stored table ``name``, for results that the job writes directly."""
        if name not in self._stored:
            self._stored[name] = StoredTable(self._spark, self._path(name), schema)
        return self._stored[name]

    def store(self, name: str, df: DataFrame) -> None:
        """Immediately overwrite the stored table ``name`` with the batch DataFrame ``df``."""
        self.table(name, df.schema).replace(df)

    def run(
        self, every: str | None = None, poll_source: Callable[[], None] = lambda: None
    ) -> None:
        """Process all available input and return, or keep running at trigger interval ``every``.

        ``poll_source`` is called at startup, then at the same interval, to enqueue new input.
        If one query fails, the others are stopped and its error is raised.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # State partitions are never coalesced, so base their default count on the available cores.
        shuffle_defaults = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self._spark))
        }
        interval_seconds = (
            _parse_interval_seconds(self._spark, every) if every else math.inf
        )
        poll_source()
        last_polled_at = time.monotonic()
        with ExitStack() as cleanup:
            # A file sink reads its config from this session, not from the query's cloned session.
            cleanup.enter_context(_session_defaults(self._spark, _WRITER_DEFAULTS))
            active_queries = []
            with _session_defaults(self._spark, _STATE_DEFAULTS | shuffle_defaults):
                for name, writer in self._writers.items():
                    checkpoint_path = self._path(f"progress/{name}")
                    active_queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
                    cleanup.callback(active_queries[-1].stop)
            while active_queries:
                time.sleep(_POLL_SECONDS)
                if time.monotonic() - last_polled_at >= interval_seconds:
                    poll_source()
                    last_polled_at = time.monotonic()
                for query in [query for query in active_queries if not query.isActive]:
                    query.awaitTermination()
                    active_queries.remove(query)

    def _path(self, name: str) -> str:
        return f"{self._out_dir}/{name}"


def _parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    epoch_plus_interval = timestamp_seconds(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_millis(epoch_plus_interval)).first()[0] / 1000


def _make_batch_handler(
    table: StoredTable, write_batch: BatchCallback, after_batch: BatchCallback | None
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        write_batch(batch_df)
        if after_batch:
            after_batch(table.read())

    return process_batch


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, e.g. while a starting query copies them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
