"""Incremental file discovery whose cost scales with what changed, not with the full history.

A set of paths is *settled* once a scan finds that all of them have been ingested. Its digest is
then cached, and later scans prune the paths to compare in four steps:

1. A settled folder is not listed while its stamp is unchanged.
2. A listed folder is skipped while its digest is unchanged.
3. A large folder is hash-partitioned into *shards*, and shards with a settled digest are skipped.
4. The remaining paths are looked up in the ingestion history, which is scanned but not shuffled as
   long as their hashes can be broadcast.

The cache is only an optimization. A file that is reported but never ingested is reported again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallymark.operators.skew import lookup_join
from tallymark.operators.stats import union_by_name
from tallymark.sources.listing import FileListing, Walker, parent_folder, list_files
from tallymark.sources.scratch import Snapshot, snapshot
from tallymark.sources.stored_table import StoredTable

# Approximate maximum number of paths per shard. A folder's shard count doubles as it grows.
_SHARD_NAMES = 256
_FOLDER_SCHEMA = "folder string, stamp long, digest long"
_SHARD_SCHEMA = "folder string, digest long"


class NewFileDetector:
    """Detects new files in the tree of a ``walker``, caching state at the path prefix ``notes``."""

    def __init__(self, spark: SparkSession, walker: Walker, notes: str) -> None:
        self._spark, self._walker = spark, walker
        self._folders = StoredTable(spark, f"{notes}-folders", _FOLDER_SCHEMA)
        self._shards = StoredTable(spark, f"{notes}-shards", _SHARD_SCHEMA)

    def new_files(self, taken: DataFrame) -> Snapshot | None:
        """Return ``file_path`` and ``folder`` for files not in ``taken``; None if all are settled."""
        known_folders_df = self._folders.read()
        listing = list_files(
            self._spark,
            self._walker,
            known_folders_df if self._folders.folders else None,
        )
        folder_status = _detect_folder_changes(listing, known_folders_df)
        new_files = None
        folders_df = folder_status.df.filter("is_there").select(
            "folder", "stamp", "digest"
        )
        if folder_status.metrics["differing"]:
            candidates_df = _shard_changed_folders(listing, folder_status)
            is_sharded = folder_status.metrics["most_names"] > _SHARD_NAMES
            new_files = (
                self._by_shard(candidates_df, folder_status, taken)
                if is_sharded
                else _not_among(candidates_df, taken)
            )
            pending_folders_df = new_files.df.select("folder").distinct()
            folders_df = union_by_name(
                folders_df.join(pending_folders_df, "folder", "anti"),
                pending_folders_df,
            )
        if folder_status.metrics["altered"]:
            self._folders.replace(folders_df)
        return new_files

    def _by_shard(
        self, names: DataFrame, folder_status: Snapshot, taken: DataFrame
    ) -> Snapshot:
        """Check only the ``names`` in unsettled shards, and cache the shards with no new files."""
        settled_df = self._shards.read()
        is_unsettled = isnull("is_settled")
        shards = snapshot(
            names.groupBy("folder", "shards", "shard")
            .agg(_file_paths_digest())
            .join(
                settled_df.withColumn("is_settled", lit(True)),
                ["folder", "digest"],
                "left",
            ),
            open=count_if(is_unsettled),
        )
        unsettled_df = shards.df.filter(is_unsettled).select("shard")
        candidates_df = lookup_join(
            names,
            unsettled_df,
            "shard",
            shards.metrics["open"],
            "semi",
            keys_from=unsettled_df,
        )
        new_files = _not_among(candidates_df, taken)

        ingested_shards_df = shards.df.filter("shards > 1").join(
            new_files.df, "shard", "anti"
        )
        unchanged_df = folder_status.df.filter("is_there AND NOT differs").select(
            "folder"
        )
        retained_df = lookup_join(
            settled_df,
            unchanged_df,
            "folder",
            folder_status.count,
            "semi",
            folder_status.metrics["all_bytes"],
        )
        self._shards.replace(
            retained_df.union(ingested_shards_df.select(retained_df.columns))
        )
        return new_files


def _file_paths_digest() -> Column:
    return bit_xor(xxhash64("file_path")).alias("digest")


def _detect_folder_changes(found: FileListing, known_folders_df: DataFrame) -> Snapshot:
    """Return each ``folder`` with its ``stamp``, path ``digest`` and whether that ``differs``."""
    digests_df = found.files.groupBy(parent_folder()).agg(
        _file_paths_digest(), count("*").alias("names")
    )
    combined_df = union_by_name(
        found.folders,
        digests_df,
        known_folders_df.toDF("folder", "old_stamp", "old_digest"),
    )
    digest = col("digest")
    digest_changed = col("differs")
    folder_status_df = (
        combined_df.groupBy("folder")
        .agg(*(F.max(name).alias(name) for name in combined_df.columns[1:]))
        .withColumn("is_there", isnotnull("was_skipped") | isnotnull(digest))
        .withColumn(
            "digest", when(col("was_skipped"), col("old_digest")).otherwise(digest)
        )
        .withColumn(
            "differs", isnotnull(digest) & ~digest.eqNullSafe(col("old_digest"))
        )
    )
    is_unchanged = (
        col("is_there") & ~digest_changed & col("stamp").eqNullSafe(col("old_stamp"))
    )
    return snapshot(
        folder_status_df,
        altered=count_if(~is_unchanged),
        differing=count_if(digest_changed),
        most_names=F.max(when(digest_changed, col("names"))),
        differing_bytes=F.sum(when(digest_changed, octet_length("folder"))),
        all_bytes=F.sum(octet_length("folder")),
    )


def _shard_changed_folders(found: FileListing, folder_status: Snapshot) -> DataFrame:
    """Return the files in changed folders, each hashed to a ``shard`` of its folder's ``shards``."""
    shard_bits = greatest(ceil(log2(col("names") / _SHARD_NAMES)), lit(0))
    num_shards = F.pow(2, shard_bits).cast("long").alias("shards")
    changed_df = folder_status.df.filter("differs").select("folder", num_shards)
    folder_count = folder_status.metrics["differing"]
    size_bytes = folder_status.metrics["differing_bytes"]
    files_df = found.files.select("file_path", parent_folder())
    shard_id = xxhash64("folder", pmod(xxhash64("file_path"), "shards"))
    return lookup_join(
        files_df, changed_df, "folder", folder_count, "inner", size_bytes
    ).withColumn("shard", shard_id)


def _not_among(names: DataFrame, taken: DataFrame) -> Snapshot:
    path = col("file_path")
    path_hash = xxhash64("file_path").alias("hash")
    candidates = snapshot(
        names.select(path, "folder", "shard"), first=F.min(path), last=F.max(path)
    )
    if not candidates.count:
        return candidates
    # The range filter lets Parquet skip other subtrees, and older files when paths sort by date.
    in_range_df = taken.filter(
        path.between(candidates.metrics["first"], candidates.metrics["last"])
    )
    hashes_df = candidates.df.select(path_hash)
    ingested_df = lookup_join(
        in_range_df.select(path, path_hash),
        hashes_df,
        "hash",
        candidates.count,
        "semi",
        0,
        hashes_df,
    )
    return snapshot(
        candidates.df.join(ingested_df, "file_path", "anti"), replacing=candidates
    )
