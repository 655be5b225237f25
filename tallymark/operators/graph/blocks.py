"""A block-partitioned graph, for algorithms that pass values along most edges in each step.

Joining values to edges shuffles one row per edge in every step. Here the edges are partitioned
once, by the block of their destination user, and cached. A step then shuffles only the values,
sending each user's value once to every block that subscribes to it.

Blocks exchange *messages*: rows of compressed arrays tagged with a topic. A larger graph gets
more blocks rather than larger ones, though all of a user's incoming edges stay in one block.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tallymark.operators.graph.runs import (
    hashed,
    members,
    find_positions,
    find_run_starts,
)
from tallymark.settings import BLOCK_LINKS
from tallymark.sources.scratch import snapshot

_MESSAGE_SCHEMA = (
    "block int, topic string, sender int, arrays array<binary>, figures array<double>"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "topic": pa.string(),
        "sender": pa.int32(),
        "arrays": pa.list_(pa.binary()),
        "figures": pa.list_(pa.float64()),
    }
)
# Compressed array header: dtype, delta-encoding flag, byte plane count, uncompressed size in bytes.
_HEADER_FORMAT = "<c?Bq"
_GATHERED_ROWS, _TRIAL_VALUES = 2_000_000, 2048
# Below this many edges, a separate task is not worth the overhead.
_SMALL_LINK_COUNT = 50_000


class Message(NamedTuple):
    """A payload of ``arrays`` for a ``block``; ``figures`` holds metrics for :func:`sum_metric`."""

    block: int
    topic: str
    arrays: Sequence[np.ndarray]
    figures: Sequence[float] = ()


class Inbox:
    """The messages for one ``block`` out of ``count``, grouped by topic and ordered by sender."""

    def __init__(self, block: int, count: int, *tables: pa.Table) -> None:
        self.block = block
        self.count = count
        self._topics = defaultdict(list)
        for table in tables:
            topics = table["topic"].to_pylist()
            senders = table["sender"].to_pylist()
            for topic, sender, arrays in zip(topics, senders, table["arrays"]):
                self._topics[topic].append((sender, arrays))

    def parcels(self, topic: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield ``(sender, arrays)`` for each message on ``topic``, decompressing lazily."""
        for sender, arrays in sorted(
            self._topics[topic], key=lambda message: message[0]
        ):
            yield sender, [
                _decompress_array(array.as_buffer()) for array in arrays.values
            ]

    def get(self, topic: str, width: int) -> list[np.ndarray]:
        """Return the first ``width`` arrays on ``topic``, each concatenated across senders."""
        payloads = [arrays for _, arrays in self.parcels(topic)] or [
            [np.zeros(0, np.int64)] * width
        ]
        return [
            np.concatenate([payload[i] for payload in payloads]) for i in range(width)
        ]

    def block_of(self, ids: np.ndarray) -> np.ndarray:
        return (hashed(ids) % self.count).astype(np.min_scalar_type(self.count))

    def scatter(
        self, topic: str, ids: np.ndarray, *arrays: np.ndarray
    ) -> Iterator[Message]:
        """Hash-partition ``arrays`` by ``ids`` into per-block messages, preserving order."""
        blocks = self.block_of(ids)
        order = np.argsort(blocks, kind="stable")
        for start, end in pairwise([*find_run_starts(blocks[order]), len(order)]):
            indices = order[start:end]
            yield Message(
                blocks[indices[0]], topic, [array[indices] for array in arrays]
            )

    def tell(self, *values: np.ndarray, missing: int = 0) -> Iterator[Message]:
        """Publish per-user ``values`` to the subscribing blocks on the topic ``told``."""
        padded = [np.append(array, missing) for array in values]
        for block, positions in self._listeners():
            yield Message(block, "told", [array[positions] for array in padded])

    def tell_lists(self, sizes: np.ndarray, values: np.ndarray) -> Iterator[Message]:
        """Like :meth:`tell`, for per-user lists given as ``sizes`` and flattened ``values``."""
        offsets = np.append(0, np.cumsum(sizes))
        sizes = np.append(sizes, 0)
        for block, positions in self._listeners():
            selected = values[members(offsets[positions], sizes[positions])]
            yield Message(block, "told", [sizes[positions], selected])

    def _listeners(self) -> Iterator[tuple[int, np.ndarray]]:
        (ids,) = self.get("users", 1)
        return (
            (block, find_positions(ids, requested_ids))
            for block, (requested_ids,) in self.parcels("wanted")
        )


# Processes one block's inbox and returns either outgoing messages or a table of result rows.
BlockFunction = Callable[[Inbox], Iterable[Message] | pa.Table]


class Exchange:
    """Routes messages between blocks, with enough blocks to hold ``size`` edges and users."""

    def __init__(self, spark: SparkSession, size: int) -> None:
        min_blocks = min(
            spark.sparkContext.defaultParallelism, size // _SMALL_LINK_COUNT + 2
        )
        self.count = max(min_blocks, size // BLOCK_LINKS.get(spark) + 1)

    def deal(self, df: DataFrame, key: str, topic: str) -> DataFrame:
        """Pack ``df`` into messages partitioned by ``key``. Columns must be numeric and non-null."""
        count = self.count

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                order = np.argsort(table[key].to_numpy())
                arrays = {
                    name: table[name].to_numpy()[order] for name in table.column_names
                }
                messages = Inbox(0, count).scatter(topic, arrays[key], *arrays.values())
                yield from _messages_to_table(0, messages).to_batches()

        return df.mapInArrow(pack, _MESSAGE_SCHEMA)

    def run(
        self, messages: DataFrame, work: BlockFunction, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``work`` to each block with ``messages``. Pass a ``schema`` if it returns rows."""
        task = partial(_process_block, work, self.count)
        blocks = self._delivered(messages).groupBy("block")
        return blocks.applyInArrow(lambda key, table: task(key, table), schema)

    def stream(
        self,
        messages: DataFrame,
        work: Callable[[Inbox], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`run`, but ``work`` yields record batches to support large outputs."""
        count = self.count

        def process_batches(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from work(Inbox(key[0].as_py(), count, *map(pa.table, batches)))

        return (
            self._delivered(messages)
            .groupBy("block")
            .applyInArrow(process_batches, schema)
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.count, "block")


class BlockGraph(Exchange):
    """Users and their incoming edges, partitioned into cached blocks. Use as a context manager.

    The first column of ``users`` must be ``user_id``; ``links`` must start with ``src``, ``dst``.
    Each step's inbox exposes their columns as the topics ``users``, sorted by id, and ``links``,
    sorted by ``src``. In the inbox, ``dst`` is an index into the block's users and ``src`` is an
    index into the values on the topic ``told``. Edges to unknown users are dropped.
    """

    def __init__(self, users: DataFrame, links: DataFrame, size: int) -> None:
        super().__init__(users.sparkSession, size)
        messages = self.deal(users, "user_id", "users").union(
            self.deal(links, "dst", "links")
        )
        build_index = partial(_index, len(users.columns), len(links.columns))
        self._stored = snapshot(self.run(messages, build_index))
        self._held = (
            self._delivered(self._stored.df).sortWithinPartitions("block").persist()
        )
        # Materialise the cache, as Spark only uses its partitioning once it is populated.
        self._held.count()

    def start(self, work: BlockFunction) -> DataFrame:
        """Apply ``work`` to every block as the initial step, with no incoming messages."""
        task = partial(_process_block, work, self.count)
        return self._held.groupBy("block").applyInArrow(
            lambda key, cached: task(key, cached), _MESSAGE_SCHEMA
        )

    def step(
        self, messages: DataFrame, work: BlockFunction, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        """Like :meth:`run`, but include each block's cached users and edges in its inbox."""
        task = partial(_process_block, work, self.count)
        cogrouped = self._held.groupBy("block").cogroup(
            self._delivered(messages).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda key, cached, incoming: task(key, cached, incoming), schema
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.unpersist()
        self._stored.release()


def sum_metric(index: int) -> Column:
    """Sum the metric at ``index`` in ``figures`` over a DataFrame of messages."""
    return zeroifnull(F.sum(F.get("figures", index)))


def _index(user_width: int, link_width: int, inbox: Inbox) -> Iterator[Message]:
    """Map a block's edge endpoints to local indices, and subscribe to the source users' values."""
    users, (src, dst, *edge_attrs) = inbox.get("users", user_width), inbox.get(
        "links", link_width
    )
    id_order = np.argsort(users[0])
    yield Message(inbox.block, "users", [column[id_order] for column in users])

    dst = find_positions(users[0][id_order], dst)
    src, dst, *edge_attrs = [column[dst >= 0] for column in (src, dst, *edge_attrs)]
    src_ids, src = np.unique(src, return_inverse=True)
    yield from inbox.scatter("wanted", src_ids, src_ids)

    src_positions = np.empty(len(src_ids), np.int64)
    src_positions[np.argsort(inbox.block_of(src_ids), kind="stable")] = np.arange(
        len(src_ids)
    )
    src = src_positions[src]
    edge_order = np.argsort(src * len(id_order) + dst)
    links = (src.astype(np.int32), dst.astype(np.int32), *edge_attrs)
    yield Message(inbox.block, "links", [column[edge_order] for column in links])


def _process_block(
    work: BlockFunction, count: int, key: tuple[pa.Scalar], *tables: pa.Table
) -> pa.Table:
    block = key[0].as_py()
    result = work(Inbox(block, count, *tables))
    return result if isinstance(result, pa.Table) else _messages_to_table(block, result)


def _messages_to_table(sender: int, messages: Iterable[Message]) -> pa.Table:
    rows = [
        (
            int(block),
            topic,
            sender,
            list(map(_compress_array, arrays)),
            list(map(float, metrics)),
        )
        for block, topic, arrays, metrics in messages
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(_MESSAGE_ARROW_SCHEMA))],
        _MESSAGE_ARROW_SCHEMA,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= _GATHERED_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def _compress_array(array: np.ndarray) -> bytes:
    """Compress an array with zstd, delta-encoding it first if it holds non-decreasing integers.

    High-cardinality values compress best when split into byte planes (byte shuffling), and
    repetitive values when left as they are, so the layout is chosen from a sample.
    """

    def compress_planes(values: np.ndarray, plane_count: int) -> bytes:
        shuffled_bytes = (
            np.ascontiguousarray(values)
            .view(np.uint8)
            .reshape(-1, plane_count)
            .T.tobytes()
        )
        return pa.compress(shuffled_bytes, "zstd", asbytes=True)

    use_delta = array.dtype.kind == "i" and bool((array[1:] >= array[:-1]).all())
    encoded = np.concatenate([array[:1], np.diff(array)]) if use_delta else array
    plane_count = min(
        array.itemsize,
        1,
        key=lambda n: len(compress_planes(encoded[:_TRIAL_VALUES], n)),
    )
    header = struct.pack(
        _HEADER_FORMAT, array.dtype.char.encode(), use_delta, plane_count, array.nbytes
    )
    return header + compress_planes(encoded, plane_count)


def _decompress_array(data: pa.Buffer) -> np.ndarray:
    dtype_code, use_delta, plane_count, size = struct.unpack_from(_HEADER_FORMAT, data)
    shuffled_bytes = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :], size, "zstd"
    )
    value_bytes = np.stack(
        np.frombuffer(shuffled_bytes, np.uint8).reshape(plane_count, -1), axis=1
    )
    array = value_bytes.reshape(-1).view(dtype_code.decode())
    return np.cumsum(array, dtype=array.dtype) if use_delta else array
