"""A versioned Parquet table whose incremental loads are safe across crashes and reruns."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.types import StructType

from tallymark.sources.folders import (
    ManagedFolder,
    list_names,
    read_small_file,
    write_note,
)

CombineFn = Callable[[DataFrame], DataFrame]

_MAX_PARTS = 16


class StoredTable:
    """A single-writer, merge-on-read table with one current row per key.

    Each load is written as a new part and committed by a small numbered version file, so a crash
    leaves the previous version intact. Rows are either reduced to one per key by ``combine`` or
    upserted on ``keys``. The keys are persisted, so readers need not supply them. The first part is
    rewritten only once the later parts are much larger in total, so a load's cost does not scale
    with the table's history. If ``schema`` is given, a table with no loads reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        combine: CombineFn | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._partition_by = partition_by
        self._written: list[ManagedFolder] = []
        self._state = self._last_state()
        self._keys = list(keys) or self._state.get("keys", [])

    @property
    def loads(self) -> frozenset[str]:
        """The IDs of the loads already merged into the table."""
        return frozenset(self._state["loads"])

    @property
    def folders(self) -> list[str]:
        """The Parquet folders that make up the current version."""
        return [f"{self._path}/{part['name']}" for part in self._state["parts"]]

    def superseded_folders(self) -> list[str]:
        """List the part folders that the current version does not reference.

        A run only deletes parts that it wrote itself. The table's owner can delete these once no
        job is writing or reading an older version.
        """
        names = list_names(self._spark, self._path)
        parts = {f"{self._path}/{name}" for name in names if name.startswith("part-")}
        return sorted(parts.difference(self.folders))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if self._state["parts"]:
            return self._combined(self.folders)
        if self._schema is None:
            raise FileNotFoundError(f"nothing is stored at {self._path}")
        return self._spark.createDataFrame([], self._schema).limit(0)

    def merge(self, rows: DataFrame, loads: Iterable[str] = ()) -> None:
        """Merge ``rows`` (one per key) and record the IDs in ``loads`` in the same commit.

        An empty load does not add another part.
        """
        parts = [*self._state["parts"], self._write(rows)]
        load_ids = self.loads.union(loads)
        if len(parts) > 1 and not parts[-1]["rows"]:
            parts.pop()
            self._written.pop().remove()
            if load_ids == self.loads:
                return
        self._commit(parts, load_ids)

        base, *deltas = parts
        if sum(part["rows"] for part in deltas) > 2 * base["rows"]:
            self.compact()
        elif len(deltas) >= _MAX_PARTS:
            # Compact a part only with others that add up to its size, to limit write amplification.
            sizes = [part["rows"] for part in parts]
            candidates = (
                i for i in range(1, len(parts) - 1) if sizes[i] <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(parts) - 2)
            self._commit(
                [*parts[:start], self._write(self._combined(self.folders[start:]))],
                load_ids,
            )

    def replace(self, rows: DataFrame, loads: Iterable[str] = ()) -> None:
        """Overwrite the table with ``rows`` and its recorded load IDs with ``loads``."""
        self._commit([self._write(rows)], loads)

    def compact(self) -> None:
        """Compact all parts into a single part that physically stores one row per key."""
        if len(self._state["parts"]) > 1:
            self.replace(self.read(), self.loads)

    def _combined(self, folders: list[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        parts = [reader.parquet(path) for path in folders]
        columns = parts[0].columns
        if len(parts) == 1:
            return parts[0]
        if self._combine:
            return self._combine(reduce(DataFrame.unionByName, parts)).select(*columns)
        if not self._keys:
            raise ValueError(
                f"{self._path} has unmerged loads and needs a rule to combine them"
            )
        indexed_parts = (
            part.withColumn("_part", lit(i)) for i, part in enumerate(parts)
        )
        latest_cols = (
            max_by(name, "_part").alias(name)
            for name in columns
            if name not in self._keys
        )
        union_df = reduce(DataFrame.unionByName, indexed_parts)
        return union_df.groupBy(*self._keys).agg(*latest_cols).select(*columns)

    def _write(self, rows: DataFrame) -> dict:
        folder = ManagedFolder(self._spark, self._path, "part")
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(*self._partition_by).parquet(folder.path)
        self._written.append(folder)
        return {"name": folder.name, "rows": observation.get["rows"]}

    def _commit(self, parts: list[dict], loads: Iterable[str]) -> None:
        version = self._state["version"] + 1
        state = {
            "version": version,
            "parts": parts,
            "loads": sorted(loads),
            "keys": self._keys,
        }
        write_version(self._spark, self._path, state)
        # Retain the previous version's parts for in-flight readers.
        previous_parts, self._state = self._state["parts"], state
        self._clear_all_but(parts + previous_parts)

    def _last_state(self) -> dict:
        return read_latest_version(self._spark, self._path) or {
            "version": 0,
            "parts": [],
            "loads": [],
        }

    def _clear_all_but(self, parts: list[dict]) -> None:
        """Delete the parts written by this run that are not in ``parts``."""
        retained_names = {part["name"] for part in parts}
        for folder in [
            folder for folder in self._written if folder.name not in retained_names
        ]:
            folder.remove()
            self._written.remove(folder)


def read_latest_version(spark: SparkSession, path: str) -> dict | None:
    """Return the latest state written under ``path`` by :func:`write_version`, or None."""
    versions = [
        name for name in list_names(spark, f"{path}/versions") if name.endswith(".json")
    ]
    return (
        json.loads(read_small_file(spark, f"{path}/versions/{versions[-1]}"))
        if versions
        else None
    )


def write_version(spark: SparkSession, path: str, state: dict) -> None:
    """Write ``state`` to a version file; fail if another writer has committed that ``version``."""
    write_note(
        spark, f"{path}/versions/{state['version']:012d}.json", json.dumps(state)
    )
