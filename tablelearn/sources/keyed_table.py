"""Upserts on plain Parquet.

Each upsert writes one numbered part, and readers select the latest version per key (merge-on-read).
Parts are compacted on a binary-counter schedule: every second part also includes the previous one,
every fourth covers the last four upserts, and so on. After n upserts, read and write amplification
are both at most about log2(n). Parts are immutable, so an interruption at any point is safe for
readers and for the next run.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tablelearn.functions.sql import Sql, quoted
from tablelearn.operators.versions import current_versions
from tablelearn.sources.folders import StorageFolder
from tablelearn.sources.series import VersionedTables
from tablelearn.sources.tables import create_local_df

_TOMBSTONE = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that keeps the row with the highest ``version`` for each non-null ``key``.

    Conflicts are resolved by version, not arrival order, so late and duplicate rows are safe.
    ``schema`` includes the key and version columns. Concurrent writers are not supported.
    """

    folder: StorageFolder
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    def upsert(
        self, df: DataFrame, number: int | None = None, remove_where: Sql = "false"
    ) -> None:
        """Insert or replace the rows in ``df``. A row matching ``remove_where`` deletes its key instead.

        Upserts are numbered from 0. Repeating the ``number`` of a committed upsert is a no-op, so a
        stream can pass its batch id for idempotent writes.
        """
        n_committed = self._n_upserts()
        if number is not None and number < n_committed:
            return
        if number is not None and number > n_committed:
            raise ValueError(
                f"Upsert {number} cannot follow the {n_committed} that are stored in {self.folder.path}"
            )
        parts_to_compact = sorted(
            set(_active_parts(n_committed)) - set(_active_parts(n_committed + 1))
        )
        merged_df = _union(
            [
                self._as_changes(df, remove_where),
                *map(self._read_part, parts_to_compact),
            ]
        )
        self._parts[n_committed].write_table(
            current_versions(merged_df, self.key, self.version)
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot ``before`` a given upsert, optionally filtered to ``keys``."""
        n_upserts = self._n_upserts() if before is None else before
        df = self._all_versions(n_upserts)
        if keys is not None:
            df = df.join(keys, list(self.key), "semi")
        if len(_active_parts(n_upserts)) > 1:
            df = current_versions(df, self.key, self.version)
        return df.where(~col(_TOMBSTONE)).selectExpr(*map(quoted, self.schema.names))

    def versions(self) -> DataFrame:
        """Return the key and version of every stored row, including some outdated ones, without a shuffle."""
        return self._all_versions(self._n_upserts()).selectExpr(
            *map(quoted, [*self.key, *self.version])
        )

    def superseded(self) -> list[str]:
        """Return the paths used only by older snapshots, which a retention policy can expire.

        Excludes the snapshot before the latest upsert, as a stream may replay that batch after a restart.
        """
        n_committed = self._n_upserts()
        retained = {*_active_parts(n_committed), *_active_parts(n_committed - 1)}
        return [
            self._parts[number].path
            for number in self._parts.numbers(before=n_committed)
            if number not in retained
        ]

    @property
    def _parts(self) -> VersionedTables:
        return VersionedTables(self.folder)

    def _n_upserts(self) -> int:
        return self._parts.latest() + 1

    def _all_versions(self, n_upserts: int) -> DataFrame:
        """Union the parts covering the first ``n_upserts`` upserts, scanning each part once."""
        parts = list(map(self._read_part, _active_parts(n_upserts)))
        return _union(
            parts
            or [
                self._as_changes(
                    create_local_df(self.folder.spark, [], self.schema), "false"
                )
            ]
        )

    def _read_part(self, number: int) -> DataFrame:
        return self._parts[number].read_table()

    def _as_changes(self, df: DataFrame, remove_where: Sql) -> DataFrame:
        """Convert deletes to tombstones, which keep only the key and version to supersede older, late-arriving rows."""
        key_and_version = {*self.key, *self.version}
        select_exprs = [
            (
                quoted(name)
                if name in key_and_version
                else f"if({_TOMBSTONE}, NULL, {quoted(name)}) AS {quoted(name)}"
            )
            for name in self.schema.names
        ]
        return df.withColumn(_TOMBSTONE, expr(f"({remove_where}) IS TRUE")).selectExpr(
            *select_exprs, _TOMBSTONE
        )


def _active_parts(n_upserts: int) -> list[int]:
    """Return the part numbers covering the first ``n_upserts`` upserts, oldest first, e.g. [3, 5, 6] for 7."""
    if n_upserts <= 0:
        return []
    without_lowest_bit = n_upserts & (n_upserts - 1)
    return [*_active_parts(without_lowest_bit), n_upserts - 1]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
