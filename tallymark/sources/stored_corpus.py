"""A stored corpus and its word counts, incrementally synced with a directory tree."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tallymark.operators import words
from tallymark.operators.skew import lookup_join
from tallymark.sources.listing import list_files, create_walker
from tallymark.sources.pieces import CHUNK_BYTES, PieceReader, estimate_read_tasks
from tallymark.sources.scratch import Snapshot, snapshot
from tallymark.sources.store import TableStore
from tallymark.sources.text_tree import (
    STORED_FILE_SCHEMA,
    STORED_CHUNK_SCHEMA,
    inspect_files,
    load_files,
    create_tree_reader,
)

# Size of a file version's entry in a lookup table, excluding its path.
_FILE_VERSION_BYTES = 32


class StoredCorpus:
    """The tables under ``data_dir/corpus``, which the word jobs read in place of ``corpus_files``.

    A *file version* is a file's text as stored by one run. The text table is append-only: when a
    file is modified or deleted, its version is *retired* (soft-deleted) and its words are
    subtracted from the counts, so each run writes only the changes. Retired versions are purged on
    request, or once their size exceeds that of the current ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._store = TableStore(spark, f"{data_dir}/corpus")
        table = self._store.table
        self._files = table(
            "files", f"{STORED_FILE_SCHEMA}, run long", keys=["file_path"]
        )
        self._texts = table(
            "texts", f"{STORED_CHUNK_SCHEMA}, run long", partition_by=["is_divided"]
        )
        self._retired = table("retired", "file_path string, run long")
        self._counts = table("counts", words.COUNTS_SCHEMA, words.net_counts)

    @property
    def exists(self) -> bool:
        """Whether the corpus has been synced at least once."""
        return self._store.version > 0

    def files(self) -> DataFrame:
        """Return each file's ``status`` and sizes, plus ``first_bad_offset`` for invalid files."""
        return self._files.read().filter(isnotnull("status"))

    def texts(self) -> DataFrame:
        """Return the current chunks of the files with status ``ok``."""
        return self._current_texts(self._store.facts)

    def counts(self) -> DataFrame:
        """Return the count ``n`` of each ``word`` in :meth:`texts`."""
        return self._counts.read()

    def superseded_folders(self) -> list[str]:
        """List folders from earlier runs that are no longer referenced, including purged text."""
        tables = (self._files, self._texts, self._retired, self._counts)
        return [folder for table in tables for folder in table.superseded_folders()]

    def sync(
        self,
        folder: str,
        strict: bool = False,
        trust_mtime: bool = False,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Apply all changes in one transaction and report on every file present before or after.

        The first run's ``chunk_bytes`` is reused by later runs, since digests depend on it.
        """
        chunk_bytes = self._store.facts.get("piece_bytes", chunk_bytes)
        reader = replace(
            create_tree_reader(self._spark, folder, chunk_bytes, strict), live=True
        )
        diff = self._compared(reader, trust_mtime)
        after_df = diff.df.filter("is_same").select("before.*")
        if diff.metrics["differing"] or not self.exists:
            with self._store.transaction() as metadata:
                metadata["piece_bytes"] = chunk_bytes
                after_df = after_df.unionByName(self._take_over(reader, diff, metadata))
                if 2 * metadata["retired_bytes"] > metadata["stored_bytes"]:
                    self._purge(metadata)

        old_status = col("before.status")
        new_status = col("status")
        has_same_digest = col("before.digest") == col("digest")
        change = when(isnull(old_status), "added").when(isnull(new_status), "removed")
        return (
            diff.df.select("file_path", "before")
            .join(after_df, "file_path", "left")
            .filter(isnotnull(coalesce(old_status, new_status)))
            .select(
                "file_path",
                change.when(has_same_digest, "unchanged")
                .otherwise("changed")
                .alias("change"),
                old_status.alias("status_before"),
                new_status.alias("status_after"),
                col("before.word_count").alias("words_before"),
                col("word_count").alias("words_after"),
            )
        )

    def purge(self) -> None:
        """Rewrite the text table without retired file versions, superseding the old folders."""
        if self._store.facts.get("retired_files"):
            with self._store.transaction() as metadata:
                self._purge(metadata)

    def _compared(self, reader: PieceReader, trust_mtime: bool) -> Snapshot:
        """Join the listing to the stored records (``before``); flag unchanged files ``is_same``."""
        listing = list_files(
            self._spark, create_walker(reader.file_system, reader.root)
        )
        stored_df = self.files().select("file_path", struct("*").alias("before"))
        joined_df = listing.files.join(stored_df, "file_path", "full")
        has_same_size = col("size") == col("before.byte_count")
        is_trusted = lit(trust_mtime) & (
            col("modified_at") == col("before.modified_at")
        )
        is_trusted &= col("before.status") == "ok"

        to_hash_df = joined_df.filter(
            has_same_size & ~is_trusted.eqNullSafe(True)
        ).drop("before")
        num_tasks = estimate_read_tasks(self._spark, listing.count, listing.size)
        digests = inspect_files(reader, to_hash_df, num_tasks).select(
            "file_path", "digest"
        )
        is_same = has_same_size & (is_trusted | (col("digest") == col("before.digest")))
        hashed_df = joined_df.join(digests, "file_path", "left")
        is_changed = ~col("is_same")
        is_retired = is_changed & (col("before.status") == "ok")
        sum_exprs = {
            "size": when(is_changed, col("size")),
            "retired_files": when(is_retired, 1),
            "retired_bytes": when(is_retired, col("before.byte_count")),
            "retired_names": when(
                is_retired, octet_length("file_path") + _FILE_VERSION_BYTES
            ),
        }
        return snapshot(
            hashed_df.withColumn("is_same", is_same.eqNullSafe(True)).drop("digest"),
            differing=count_if(is_changed),
            **{name: zeroifnull(F.sum(expr)) for name, expr in sum_exprs.items()},
        )

    def _take_over(
        self, reader: PieceReader, diff: Snapshot, metadata: dict
    ) -> DataFrame:
        """Load changed files, retire their previous versions and return the new file records."""
        run_id = lit(self._store.version + 1).cast("long")
        metrics = diff.metrics
        changed_df = diff.df.filter(~col("is_same"))
        to_load_df = changed_df.filter(isnotnull("size")).select(
            "file_path", "size", "modified_at"
        )
        num_tasks = estimate_read_tasks(
            self._spark, metrics["differing"], metrics["size"]
        )

        def write_chunks(chunks: DataFrame) -> DataFrame:
            self._texts.merge(chunks.withColumn("run", run_id))
            return self._texts.read().filter(col("run") == run_id)

        records = load_files(reader, to_load_df, num_tasks, write_chunks).withColumn(
            "run", run_id
        )
        self._files.merge(
            changed_df.select("file_path").join(records, "file_path", "left")
        )

        texts = self._texts.read()
        delta_df = texts.filter(col("run") == run_id).select("body", lit(1).alias("n"))
        if metrics["retired_files"]:
            retired_df = changed_df.filter("before.status = 'ok'").select(
                "file_path", "before.run"
            )
            self._retired.merge(retired_df)
            retracted_df = _filter_by_file_version(texts, retired_df, metrics, "semi")
            delta_df = delta_df.union(retracted_df.select("body", lit(-1)))
        self._counts.merge(words.net_counts(words.tokenize(delta_df, "n")))

        metadata["stored_bytes"] = metadata.get("stored_bytes", 0) + metrics["size"]
        for name in ("retired_files", "retired_bytes", "retired_names"):
            metadata[name] = metadata.get(name, 0) + metrics[name]
        return records

    def _purge(self, metadata: dict) -> None:
        self._texts.replace(self._current_texts(metadata))
        self._files.replace(self.files())
        self._retired.replace(self._retired.read().limit(0))
        self._counts.compact()
        metadata["stored_bytes"] -= metadata["retired_bytes"]
        metadata.update(retired_files=0, retired_bytes=0, retired_names=0)

    def _current_texts(self, metadata: dict) -> DataFrame:
        if not metadata.get("retired_files"):
            return self._texts.read()
        return _filter_by_file_version(
            self._texts.read(), self._retired.read(), metadata, "anti"
        )


def _filter_by_file_version(
    texts: DataFrame, retired_df: DataFrame, stats: dict, how: str
) -> DataFrame:
    """Semi- or anti-join text chunks against the file versions in ``retired_df``."""
    file_version = struct("file_path", "run").alias("edition")
    count = stats["retired_files"]
    size = stats["retired_names"]
    keyed_df = texts.select("*", file_version)
    retired_keys = retired_df.select(file_version)
    return lookup_join(keyed_df, retired_keys, "edition", count, how, size).drop(
        "edition"
    )
