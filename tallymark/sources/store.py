"""Atomic transactions across multiple stored tables."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymark.sources.stored_table import (
    CombineFn,
    StoredTable,
    read_latest_version,
    write_version,
)


class TableStore:
    """A set of tables, each stored at ``path/<name>``, that share one version file.

    Loads are committed at the end of a :meth:`transaction`, so a job's results stay consistent with
    its record of processed input even after a crash. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._state = read_latest_version(spark, path) or {
            "version": 0,
            "tables": {},
            "facts": {},
        }
        self._members: dict[str, _MemberTable] = {}

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._state["version"]

    @property
    def facts(self) -> dict:
        """A copy of the key-value metadata recorded by transactions."""
        return dict(self._state["facts"])

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        combine_fn: CombineFn | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Get or create a table, append-only if created without ``combine_fn`` or ``keys``."""
        if name not in self._members:
            initial_state = {
                "parts": [],
                "loads": [],
                "keys": list(keys),
                "appends": not (combine_fn or keys),
            }
            state = self._state["tables"].get(name, initial_state)
            merge_fn = _identity if state["appends"] else combine_fn
            table_args = (
                self._spark,
                f"{self._path}/{name}",
                schema,
                merge_fn,
                keys,
                partition_by,
            )
            self._members[name] = _MemberTable(state, *table_args)
        return self._members[name]

    @contextmanager
    def transaction(self) -> Iterator[dict]:
        """Atomically commit the block's loads and changes to :attr:`facts`; roll back on error."""
        metadata = self.facts
        try:
            yield metadata
        except BaseException:
            for member in self._members.values():
                member.roll_back()
            raise
        tables = self._state["tables"] | {
            name: member.state for name, member in self._members.items()
        }
        state = {"version": self.version + 1, "tables": tables, "facts": metadata}
        write_version(self._spark, self._path, state)
        self._state = state
        for member in self._members.values():
            member.confirm()


class _MemberTable(StoredTable):
    """A table whose list of parts is managed by a :class:`TableStore`."""

    def __init__(self, state: dict, *table_args: object) -> None:
        self._confirmed = self._previous = state
        super().__init__(*table_args)

    @property
    def state(self) -> dict:
        return self._state

    def confirm(self) -> None:
        self._confirmed, self._previous = self._state, self._confirmed
        self.roll_back()

    def roll_back(self) -> None:
        """Restore the committed state and delete parts unused by it or the previous version."""
        self._state = self._confirmed
        self._clear_all_but(self._confirmed["parts"] + self._previous["parts"])

    def _last_state(self) -> dict:
        return self._confirmed

    def _commit(self, parts: list[dict], loads: Iterable[str]) -> None:
        self._state = self._state | {"parts": parts, "loads": sorted(loads)}


def _identity(rows: DataFrame) -> DataFrame:
    return rows
