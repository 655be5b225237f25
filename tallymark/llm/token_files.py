"""Read and write Huffman-coded token id files.

A folder contains ``code.json``, with each id's code length and the block size, and the files
``documents/part-*`` sorted by ascending ``doc_id``. Each document is one record: its ``start``
offset in the global token stream, ``n_tokens``, the encoded ``bits``, and ``checkpoints``, the bit
offset of each block. Records are stored as uncompressed Parquet, so readers can seek by id or
position and Spark can commit complete files on any file system. ``code.json`` is written last.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    try_divide,
    zeroifnull,
)

from tallymark.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    raw_bytes,
    broadcast_model,
    rebatch_by_size,
)
from tallymark.llm.huffman import HuffmanCode
from tallymark.operators.ranking import add_running_totals
from tallymark.sources.folders import read_small_file, write_note
from tallymark.sources.scratch import snapshot

_RECORD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)
_MIN_LONG = -(2**63)
# Caps the broadcast file layout at 24 MB. Beyond this limit, file size grows instead.
_MAX_FILES = 2**20


def write(
    tokens: DataFrame,
    folder: str,
    max_bits: int = 20,
    block_ids: int = 256,
    file_ids: int = 2**25,
) -> None:
    """Write ``tokenizing.tokenize_documents`` output, Huffman-coded by global token frequency.

    ``max_bits`` limits the code length, which bounds the size of the decoding table. Each file
    holds about ``file_ids`` tokens. Null document ids sort first, and rows with the same id are
    ordered by their encoded bits. Empty input produces a folder that reads back as empty.
    """
    if min(block_ids, file_ids) < 1:
        raise ValueError("block_ids and file_ids must be positive")
    spark = tokens.sparkSession
    id_bytes = F.max(try_divide(length("ids"), "n_tokens")).cast("int")
    token_snapshot = snapshot(
        tokens.select("doc_id", "n_tokens", "ids"),
        id_bytes=id_bytes,
        total=zeroifnull(F.sum("n_tokens")),
    )
    id_dtype = f"<u{token_snapshot.metrics['id_bytes'] or 4}"
    code = HuffmanCode.of_counts(
        _count_token_ids(token_snapshot.df, id_dtype), max_bits
    )
    layout = _plan_file_layout(
        token_snapshot.df,
        max(file_ids, token_snapshot.metrics["total"] // _MAX_FILES + 1),
    )
    encoding_bc = broadcast_model(spark, (code, layout))

    def encode_batches(batches: Batches) -> Batches:
        code, layout = encoding_bc.value
        first_ids = layout["first_id"].to_numpy()
        starts = layout["start"].to_numpy()
        for batch in rebatch_by_size(batches, "ids"):
            ids = raw_bytes(batch["ids"])[0].view(id_dtype)
            counts = batch["n_tokens"].to_numpy()
            bits, checkpoints = code.encode(ids, counts, block_ids)
            doc_ids = batch["doc_id"].fill_null(_MIN_LONG).to_numpy()
            file_indices = (
                np.searchsorted(first_ids, doc_ids, "right").astype(np.int32) - 1
            )
            yield pa.record_batch(
                [
                    file_indices,
                    batch["doc_id"],
                    starts[file_indices],
                    counts,
                    checkpoints,
                    bits,
                ],
                ["file", "doc_id", "start", "n_tokens", "checkpoints", "bits"],
            )

    # Encode before sorting so that only compressed data is shuffled.
    file_window = Window.partitionBy("file").orderBy("doc_id", "bits", "n_tokens")
    preceding_tokens = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    records = (
        token_snapshot.df.mapInArrow(encode_batches, f"file int, {_RECORD_SCHEMA}")
        .repartitionById(max(len(layout), 1), "file")
        .withColumn("start", col("start") + coalesce(preceding_tokens, lit(0)))
        .drop("file")
    )
    records.write.parquet(f"{folder}/documents", compression="none")
    token_snapshot.release()
    header = {"block_ids": block_ids, "code_lengths": code.lengths.tolist()}
    write_note(spark, f"{folder}/code.json", json.dumps(header))


def read(
    spark: SparkSession, folder: str, min_start: int = 0, max_start: int | None = None
) -> DataFrame:
    """Decode the documents with ``start`` in ``[min_start, max_start]``, or all by default.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` packed as little-endian uint32.
    """
    header = json.loads(read_small_file(spark, f"{folder}/code.json"))
    block_ids = header["block_ids"]
    code_bc = broadcast_model(spark, HuffmanCode(np.array(header["code_lengths"])))

    def decode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "bits"):
            counts = batch["n_tokens"].to_numpy()
            ids = code_bc.value.decode(
                batch["bits"], batch["checkpoints"], counts, block_ids
            )
            packed_ids = binary_array(
                ids.astype("<u4", copy=False), lengths_to_offsets(counts)
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", packed_ids
            )

    start = col("start")
    records = spark.read.schema(_RECORD_SCHEMA).parquet(f"{folder}/documents")
    filtered_df = records.filter(
        start >= min_start if max_start is None else start.between(min_start, max_start)
    )
    return filtered_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(tokens: DataFrame, id_dtype: str) -> np.ndarray:
    """Return token frequencies across all documents, indexed by token id."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in rebatch_by_size(batches, "ids"):
            counts = np.bincount(
                raw_bytes(batch["ids"])[0].view(id_dtype), minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    id_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = id_counts["id"].to_numpy()
    totals = np.zeros(ids.max(initial=0) + 1, np.int64)
    totals[ids] = id_counts["n"].to_numpy()
    return totals


def _plan_file_layout(tokens: DataFrame, file_ids: int) -> pa.Table:
    """Return each output file's first document id (``first_id``) and ``start`` offset, in order."""
    by_doc = tokens.groupBy(coalesce("doc_id", lit(_MIN_LONG)).alias("id"))
    offsets_df = add_running_totals(
        by_doc.agg(F.sum("n_tokens").alias("n")), ["id"], end=col("n")
    )
    start = col("end") - col("n")
    files_df = offsets_df.groupBy(floor(start / file_ids).alias("file")).agg(
        F.min("id").alias("first_id"), F.min(start).alias("start")
    )
    return files_df.toArrow().sort_by("file")
