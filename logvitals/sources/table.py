"""Mutable tables backed by Parquet files and a commit log. Delta or Iceberg could replace this module.

Overwriting Parquet in place exposes partial writes to readers and loses rows if the job fails. Each write is therefore
a plain ``DataFrame.write`` to a new subdirectory, a *commit*, which becomes visible once an empty marker file with its
name exists in ``_commits``. A table consists of its latest replace commit and all later ones, minus deleted rows.

A write may have a label, such as a micro-batch ID, that acts as an idempotency key. Repeating a labelled write is a
no-op, which makes replays and reruns safe.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logvitals.functions.joins import split_by_match
from logvitals.sources.layout import PartitionLayout, validate_label
from logvitals.sources.scratch import hadoop_path, glob_paths

REMOVED = "is_removed"


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table after this job read it. The write was not committed; retry the job."""


class Commit(NamedTuple):
    number: str
    kind: str
    label: str
    attempt: str


@dataclasses.dataclass(frozen=True)
class Table(PartitionLayout):
    """A merge-on-read table. Deletes match on ``key``, and every ``fold_after`` small commits are compacted into one.

    If ``is_large`` is set, reads scan the table twice so that only rows that may have been deleted are shuffled.
    """

    key: tuple[str, ...] = ()
    fold_after: int = 30
    snapshot: tuple[Commit, ...] | None = None
    is_large: bool = False

    def pinned(self) -> Table:
        """Return the table pinned to its current snapshot. Writes through it fail if the table has since changed."""
        return dataclasses.replace(self, snapshot=self.commits())

    def commits(self) -> tuple[Commit, ...]:
        """Return all commits, oldest first."""
        return self._listed() if self.snapshot is None else self.snapshot

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def read(
        self,
        *conditions: Column,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. Conditions from :meth:`during`, :meth:`around` and :meth:`of` prune partitions.

        ``narrow`` filters rows during the scan, before they are shuffled for the anti join against tombstones.
        """
        table = self.pinned()
        df = narrow(table.added(*conditions)) if narrow else table.added(*conditions)
        change_commits = [
            commit
            for commit in table._current_commits()
            if commit.kind in ("amend", "fold")
        ]
        if change_commits and self.key:
            tombstones = self.scan(change_commits, col(REMOVED), *conditions).alias(
                "removal"
            )
            key_matches = [
                col(f"row.{name}") == col(f"removal.{name}") for name in self.key
            ]
            is_deleted_later = col("row.commit") < col("removal.commit")
            should_split = self.is_large and not narrow
            candidates, unmatched = (
                split_by_match(df, tombstones, self.key)
                if should_split
                else (df, df.limit(0))
            )
            df = (
                candidates.alias("row")
                .join(tombstones, [*key_matches, is_deleted_later], "left_anti")
                .union(unmatched)
            )
        return df.select(self.columns)

    def added(self, *conditions: Column) -> DataFrame:
        """Read inserted rows without applying tombstones. This avoids a join but may include deleted rows."""
        return self.scan(self._current_commits(), ~col(REMOVED), *conditions)

    def scan(self, commits: Sequence[Commit], *conditions: Column) -> DataFrame:
        """Read the inserts and deletes in ``commits``, distinguished by ``is_removed``."""
        return self._read(
            list(map(self._location, commits)),
            conditions,
            f"{REMOVED} boolean",
            "commit string",
        )

    def changes(self, label: str) -> DataFrame:
        """Read the inserts and deletes in the commit with this label."""
        if not label:
            raise ValueError("Only a write with a label can be looked up.")
        return self.scan(
            [commit for commit in self.commits() if commit.label == label]
        ).select(*self.columns, REMOVED)

    def last_replacement(self) -> DataFrame:
        """Read the latest replace commit using the schema it was written with."""
        commits = [commit for commit in self.commits() if commit.kind == "replace"]
        if not commits:
            raise LookupError(f"Nothing has been published at {self.path}.")
        return self.spark.read.parquet(self._location(commits[-1])).drop(
            REMOVED, *self._folders()
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._commit("replace", df.withColumn(REMOVED, lit(False)), label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._commit("append", df.withColumn(REMOVED, lit(False)), label)

    def amend(self, changes: DataFrame, label: str = "") -> None:
        """Apply inserts and deletes atomically. ``changes`` has the schema that :meth:`changes` returns."""
        if not self.key:
            raise ValueError(f"Rows cannot be removed from {self.path}: it has no key.")
        self._commit("amend", changes, label)

    def swap(self, old_df: DataFrame, new_df: DataFrame, label: str = "") -> None:
        """Replace the stored rows ``old_df`` with ``new_df``. Rows present in both are not rewritten."""
        tombstones = old_df.select(*self.columns, lit(True).alias(REMOVED))
        self.amend(
            self._net_effect(
                tombstones.union(new_df.select(*self.columns, lit(False)))
            ),
            label,
        )

    def compact(self) -> None:
        """Rewrite the table as one commit, so that reads open fewer files and have no tombstones to apply."""
        table = self.pinned()
        if len(table._current_commits()) > 1:
            table.replace(table.read())

    def superseded_folders(self) -> list[str]:
        """Return the commit directories that new reads no longer use, for cleanup by a retention policy."""
        return [
            self._location(commit)
            for commit in sorted(set(self.commits()) - set(self._current_commits()))
        ]

    def _net_effect(self, changes: DataFrame) -> DataFrame:
        """Compute net changes by cancelling out inserts and deletes of identical rows."""
        net_count = F.sum(when(col(REMOVED), -1).otherwise(1)).alias("_balance")
        net_changes = (
            changes.groupBy(self.columns).agg(net_count).where(col("_balance") != 0)
        )
        return net_changes.withColumn(REMOVED, col("_balance") < 0)

    def _commit(self, kind: str, df: DataFrame, label: str) -> None:
        validate_label(label)
        base_commits = self.commits()
        if label and any(commit.label == label for commit in base_commits):
            return
        commit = Commit(
            f"{int(base_commits[-1].number) + 1 if base_commits else 0:010d}",
            kind,
            label,
            uuid.uuid4().hex[:8],
        )
        self._write(df.select(*self.columns, REMOVED), self._location(commit))
        file_system, marker = hadoop_path(
            self.spark, f"{self.path}/_commits/{'.'.join(commit)}"
        )
        if not self._listed(commit.number):
            file_system.create(marker, False).close()
        # If two jobs claim the same commit number concurrently, at least the later one detects the conflict here.
        if self._listed(commit.number) != (commit,):
            file_system.delete(marker, False)
            raise ConcurrentWriteError(
                f"{self.path} was written by another job meanwhile."
            )
        uncompacted = _uncompacted_commits((*base_commits, commit))
        if len(uncompacted) >= self.fold_after:
            compacted_df = (
                self._net_effect(self.scan(uncompacted))
                if self.key
                else self.scan(uncompacted)
            )
            dataclasses.replace(self, snapshot=(*base_commits, commit))._commit(
                "fold", compacted_df, ""
            )

    def _location(self, commit: Commit) -> str:
        return f"{self.path}/commit={'.'.join(commit)}"

    def _listed(self, number_glob: str = "[0-9]*") -> tuple[Commit, ...]:
        markers = glob_paths(self.spark, f"{self.path}/_commits/{number_glob}.*")
        return tuple(
            Commit(*marker.rpartition("/")[2].split(".")) for marker in markers
        )

    def _current_commits(self) -> list[Commit]:
        current = []
        for commit in self.commits():
            if commit.kind == "replace":
                current = []
            elif commit.kind == "fold":
                current = current[: len(current) - len(_uncompacted_commits(current))]
            current.append(commit)
        return current


def _uncompacted_commits(commits: Sequence[Commit]) -> list[Commit]:
    return list(
        takewhile(lambda commit: commit.kind in ("append", "amend"), reversed(commits))
    )
