"""A Parquet table with one row per key that supports upserts and deletes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from clustercost.operators.joins import compare_by_key, join_null_safe
from clustercost.operators.repeats import latest_per_key
from clustercost.sources.editions import (
    DatasetVersion,
    new_edition,
    list_published_versions,
)
from clustercost.sources.scratch import materialize

MAX_CHANGE_SETS = 16

_SNAPSHOT, _CHANGES = "snapshot.", "changes."


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a snapshot plus later change sets, each a version labeled by load id.

    Loads are atomic and idempotent, and write only the rows that they change. Reads apply the
    change sets to the snapshot. After ``MAX_CHANGE_SETS`` loads, the change sets are compacted
    into a new snapshot. Key comparisons are null-safe.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether any load has been applied."""
        return bool(list_published_versions(self.spark, self.path))

    def has_load(self, load_id: str) -> bool:
        """Return whether the load with this id has been applied."""
        return _is_load_applied(list_published_versions(self.spark, self.path), load_id)

    def read(self) -> DataFrame:
        """Read the current state of the table. Later loads don't affect the returned DataFrame."""
        active_versions = _get_active_versions(
            list_published_versions(self.spark, self.path)
        )
        if not active_versions:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        snapshot = self.spark.read.parquet(active_versions[0].path)
        if len(active_versions) == 1:
            return snapshot
        reader = self.spark.read.schema(
            _with_deleted_flag(snapshot, deleted=False).schema
        )
        change_sets = [
            reader.parquet(version.path).withColumn("_edition", lit(version.number))
            for version in active_versions[1:]
        ]
        changes = reduce(DataFrame.unionByName, change_sets)
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        if len(change_sets) > 1:
            changes = latest_per_key(changes, self.keys, ["_edition"])
        return unchanged.unionByName(
            changes.filter(~col("_deleted")).select(*snapshot.columns)
        )

    def apply(self, load_id: str, df: DataFrame) -> None:
        """Upsert rows, which must have unique keys, unless this load has already been applied."""
        self._apply(load_id, _with_deleted_flag(df, deleted=False))

    def merge(
        self, load_id: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a load with the stored rows that share its keys, unless it is already applied.

        ``combine`` reduces rows to one per key, and must accept its own output as input.
        """
        if self.has_load(load_id):
            return
        merged = combine(df)
        if self.exists():
            incoming = materialize(merged, "load")
            existing = join_null_safe(
                self.read(), incoming.select(*self.keys), self.keys, "left_semi"
            )
            merged = combine(existing.unionByName(incoming))
        self.apply(load_id, merged)

    def replace(
        self, load_id: str, df: DataFrame, outdated: DataFrame | None = None
    ) -> DataFrame:
        """Replace the ``outdated`` rows, by default the whole table, with ``df``.

        Writes only the changed rows, and returns that diff in the format of ``compare_by_key``.
        """
        if self.has_load(load_id):
            return compare_by_key(df.limit(0), df.limit(0), self.keys)
        if not self.exists():
            self.apply(load_id, df)
            return compare_by_key(df.limit(0), self.read(), self.keys)
        compared = compare_by_key(
            self.read() if outdated is None else outdated, df, self.keys
        )
        diff = materialize(compared.filter("old IS DISTINCT FROM new"), "differences")
        changes = diff.select(*self.keys, "new.*", isnull("new").alias("_deleted"))
        self._apply(load_id, changes)
        return diff

    def _apply(self, load_id: str, changes: DataFrame) -> None:
        versions = list_published_versions(self.spark, self.path)
        if not versions:
            self._publish(changes.drop("_deleted"), _SNAPSHOT + load_id)
        elif not _is_load_applied(versions, load_id):
            self._publish(changes, _CHANGES + load_id)
            if len(_get_active_versions(versions)) >= MAX_CHANGE_SETS:
                self._publish(self.read(), _SNAPSHOT + load_id)

    def _publish(self, df: DataFrame, label: str) -> None:
        with new_edition(self.spark, self.path, label) as path:
            df.write.parquet(path)


def _with_deleted_flag(df: DataFrame, deleted: bool) -> DataFrame:
    return df.withColumn("_deleted", lit(deleted))


def _is_load_applied(versions: list[DatasetVersion], load_id: str) -> bool:
    return any(
        version.label in (_SNAPSHOT + load_id, _CHANGES + load_id)
        for version in versions
    )


def _get_active_versions(versions: list[DatasetVersion]) -> list[DatasetVersion]:
    """Return the latest snapshot and the change sets published after it."""
    snapshot_indices = [
        i for i, version in enumerate(versions) if version.label.startswith(_SNAPSHOT)
    ]
    return versions[snapshot_indices[-1] :] if snapshot_indices else []
