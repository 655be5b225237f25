"""Ingest raw files from a watched directory into stored tables, processing each file exactly once.

Each batch is one transaction on the :class:`~tallymark.sources.store.TableStore` in ``out_dir``:
its output is committed atomically with its entries in the ``files`` table. A failed batch commits
nothing, and the next run reprocesses its files. To recover from a failure in strict mode, fix or
remove the file and rerun the job.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, posexplode, when, zeroifnull

from tallymark.functions.text import lines
from tallymark.operators import planets, words
from tallymark.operators.graph import adjacency
from tallymark.settings import get_parallelism
from tallymark.sources.listing import parent_folder
from tallymark.sources.pieces import estimate_read_tasks
from tallymark.sources.scratch import scratch_scope, snapshot
from tallymark.sources.sinks import MalformedInputError
from tallymark.sources.store import TableStore
from tallymark.sources.stored_table import StoredTable
from tallymark.streaming.arrivals import WatchedTree
from tallymark.streaming.runner import StreamJob

_FILE_SCHEMA = "file_path string, size long, modified_at timestamp_ntz, folder string"
_AUDIT_SCHEMA = "file_path string, status string, line_count long, first_line long"
_REJECTED_SCHEMA = "file_path string, line_no long, raw_line string, status string"
_MAX_PREVIEW_CHARS = 200


@dataclass(frozen=True)
class LineFormat:
    """Defines how a line-based file format is parsed and loaded into the target ``table``.

    ``parse`` assigns a ``status`` to each ``raw_line``, and ``rows`` converts parsed lines to rows
    matching ``schema``. ``sound`` lists the valid statuses; any other marks a line as malformed.
    """

    table: str
    schema: str
    parse: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame], DataFrame]
    sound: tuple[str, ...]


FOLLOW_LINE_FORMAT = LineFormat(
    "edges",
    "file_path string, src long, dst long",
    adjacency.parse_every_line,
    lambda records: adjacency.edges(records, "file_path"),
    ("ok", "blank"),
)
PLANET_LINE_FORMAT = LineFormat(
    "records",
    "file_path string, constellation string, star string, planet string, star_system string, "
    "mineral_value long",
    planets.parse_lines,
    lambda records: records.filter(planets.is_valid()).select(
        "file_path", *planets.TYPED_COLUMNS
    ),
    ("ok", "header"),
)


def word_counts(tree: WatchedTree, out_dir: str, every: str | None = None) -> DataFrame:
    """Maintain the word ``counts`` table and publish ``file_count``, ``checksum`` and ``top_words``.

    Publishing scans the full table, so a run that drains a backlog publishes once, at the end.
    """
    loader = _BatchLoader(tree, out_dir)
    counts_table = loader.store.table("counts", words.COUNTS_SCHEMA, words.net_counts)

    def publish() -> None:
        with scratch_scope():
            counts_df = snapshot(counts_table.read()).df
            loader.job.store("file_count", words.count_files(loader.files.read()))
            loader.job.store("checksum", words.checksum(counts_df))
            loader.job.store("top_words", words.top_words(counts_df))

    loader.run(
        "counts",
        lambda splits_df: counts_table.merge(words.count_words(splits_df)),
        every,
        publish,
    )
    return counts_table.read()


def ingest_follow_edges(
    tree: WatchedTree, out_dir: str, every: str | None = None
) -> DataFrame:
    """Load follow lines into ``edges`` and return line and stored edge counts per file."""
    files_df, audit_df, edges_df = ingest_lines(
        tree, FOLLOW_LINE_FORMAT, out_dir, every
    )
    status = col("status")
    is_rejected = ~status.isin(*FOLLOW_LINE_FORMAT.sound)

    def count_lines_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("line_count"))))

    by_file = files_df.join(audit_df, "file_path", "left").groupBy("file_path")
    line_counts_df = by_file.agg(
        count_lines_where(lit(True)).alias("line_count"),
        count_lines_where(status == "blank").alias("blank_count"),
        count_lines_where(status == "ok").alias("ok_count"),
        count_lines_where(is_rejected).alias("rejected_count"),
        F.min(when(is_rejected, col("first_line"))).alias("first_rejected"),
    )
    edge_counts_df = edges_df.groupBy("file_path").agg(F.count("*").alias("edge_count"))
    return line_counts_df.join(edge_counts_df, "file_path", "left").fillna(
        0, ["edge_count"]
    )


def ingest_planet_records(
    tree: WatchedTree, out_dir: str, every: str | None = None
) -> DataFrame:
    """Load planet lines into ``records`` and return line counts per file and status.

    The ``ok`` rows also have the ``system_count`` and ``total_value`` of the file's stored records.
    """
    _, audit_df, records_df = ingest_lines(tree, PLANET_LINE_FORMAT, out_dir, every)
    control_totals_df = planets.compute_control_totals(
        records_df, "file_path"
    ).withColumn("status", lit("ok"))
    return audit_df.drop("first_line").join(
        control_totals_df, ["file_path", "status"], "left"
    )


def ingest_lines(
    tree: WatchedTree, line_format: LineFormat, out_dir: str, every: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest lines from new files and return the ``files``, ``accounts`` and target tables.

    Lines end with LF, CR or CRLF. The ``accounts`` audit table holds the ``line_count`` and
    ``first_line`` per file and status. Malformed lines go to ``rejected`` with their file path and
    1-based ``line_no``. In strict mode, a malformed line fails its batch instead.
    """
    loader = _BatchLoader(tree, out_dir)
    target_table = loader.store.table(line_format.table, line_format.schema)
    audit_table, rejected_table = map(
        loader.store.table, ("accounts", "rejected"), (_AUDIT_SCHEMA, _REJECTED_SCHEMA)
    )
    split_keys = ["file_path", "piece_start"]
    is_malformed = ~col("status").isin(*line_format.sound)

    def load_batch(splits_df: DataFrame) -> None:
        exploded_lines = posexplode(lines("body")).alias("at", "raw_line")
        parsed_df = line_format.parse(splits_df.select(*split_keys, exploded_lines))
        malformed_line = when(is_malformed, col("raw_line"))
        records = snapshot(
            parsed_df.withColumn("raw_line", malformed_line),
            faults=count_if(is_malformed),
        )

        # The window sees only a few aggregated rows per split, regardless of the file's line count.
        file_window = Window.partitionBy("file_path").orderBy("piece_start")
        preceding_lines = F.sum("lines").over(
            file_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        split_counts_df = (
            records.df.groupBy(*split_keys, "status")
            .agg(F.count("*").alias("lines"), F.min("at").alias("first_at"))
            .withColumn("base", zeroifnull(preceding_lines) + 1)
        )
        if records.metrics["faults"]:
            malformed_df = records.df.filter(is_malformed).join(
                split_counts_df, [*split_keys, "status"]
            )
            line_no = (col("base") + col("at")).alias("line_no")
            rejected_df = malformed_df.select(
                "file_path", line_no, "raw_line", "status"
            )
            if tree.reader.strict:
                raise _build_malformed_input_error(
                    rejected_df, records.metrics["faults"]
                )
            rejected_table.merge(rejected_df)
        first_line = F.min(col("base") + col("first_at")).alias("first_line")
        by_status = split_counts_df.groupBy("file_path", "status")
        audit_table.merge(by_status.agg(F.sum("lines").alias("line_count"), first_line))
        target_table.merge(line_format.rows(records.df))

    loader.run(line_format.table, load_batch, every)
    return loader.files.read(), audit_table.read(), target_table.read()


class _BatchLoader:
    def __init__(self, tree: WatchedTree, out_dir: str) -> None:
        self._tree, self._paths = tree, tree.paths()
        self._spark = self._paths.sparkSession
        self.job, self.store = StreamJob(self._spark, out_dir), TableStore(
            self._spark, out_dir
        )
        self.files: StoredTable = self.store.table("files", _FILE_SCHEMA)

    def run(
        self,
        name: str,
        load_batch: Callable[[DataFrame], None],
        every: str | None,
        publish: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``load_batch`` with each batch's file splits, inside that batch's transaction."""
        reader = self._tree.reader

        def process_batch(paths_df: DataFrame, batch_id: int) -> None:
            if batch_id < self._batches_done():
                return
            with scratch_scope(), self.store.transaction() as commit_metadata:
                file_stats_df = reader.measure(paths_df, get_parallelism(self._spark))
                batch_files = snapshot(file_stats_df, size=zeroifnull(F.sum("size")))
                num_tasks = estimate_read_tasks(
                    self._spark, batch_files.count, batch_files.metrics["size"]
                )
                load_batch(reader.read(batch_files.df, num_tasks))
                self.files.merge(
                    batch_files.df.select("*", parent_folder()).hint("rebalance")
                )
                commit_metadata["batches"] = batch_id + 1
            if every:
                publish()

        self.job.handle_batches(name, self._paths, process_batch)
        if not every and not self._is_caught_up():
            self.job.run()
        self.job.run(every, self._discover)
        publish()

    def _discover(self) -> None:
        # Pending files are not in the table yet, so discovery would enqueue them again.
        if self._is_caught_up():
            self._tree.discover(self.files.read())

    def _is_caught_up(self) -> bool:
        return self._batches_done() == self._tree.batch_count()

    def _batches_done(self) -> int:
        return self.store.facts.get("batches", 0)


def _build_malformed_input_error(
    rejected_df: DataFrame, count: int
) -> MalformedInputError:
    first = rejected_df.orderBy("file_path", "line_no").first()
    return MalformedInputError(
        f"line {first.line_no} of {first.file_path} is malformed ({first.status}), one of {count} "
        f"in its batch: {first.raw_line[:_MAX_PREVIEW_CHARS]!r}"
    )
