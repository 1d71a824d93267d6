"""Overwrite stored tables so that a partial write is never mistaken for a complete one.

A marker file next to the tables lists the pending overwrites. While any are pending, readers get
a backup of the previous version, or an error if there is no backup.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbside.errors import InputError
from kerbside.sources.files import (
    copy_folder,
    exists,
    hadoop_path,
    join_path,
    qualify_path,
    read_marker,
    write_marker,
)

_WILDCARD = "*"


@dataclass(frozen=True)
class Replaceable:
    """The subdirectory ``name`` of ``folder``, or a group overwritten together under that name."""

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Replaceable":
        parent_dir, _, name = qualify_path(spark, path).rpartition("/")
        return cls(spark, parent_dir, name)

    def readable(self, table: str | None = None) -> str:
        """Return the path to the last complete version of a subdirectory."""
        state = self._state()
        if state["unfinished"] and not state["previous"]:
            path = join_path(self.folder, table or self.name)
            raise InputError(f"the last write of {path} did not finish; run it again")
        backup_prefix = [state["previous"]] if state["unfinished"] else []
        return join_path(self.folder, *backup_prefix, table or self.name)

    @contextmanager
    def replacing(
        self, keep: Collection[str] = (), part: str = _WILDCARD
    ) -> Iterator[None]:
        """Mark the whole target, or one part, as unfinished until the block exits successfully.

        Subdirectories in ``keep`` stay readable through a backup copy, so they must be small.
        """
        state, backup_dir = self._state(), None
        existing_names = [
            name for name in keep if exists(self.spark, join_path(self.folder, name))
        ]
        if existing_names and not state["unfinished"]:
            state["previous"] = f"_previous-{uuid.uuid4().hex}"
            backup_dir = join_path(self.folder, state["previous"])
            for name in existing_names:
                copy_folder(
                    self.spark,
                    join_path(self.folder, name),
                    join_path(backup_dir, name),
                )
        other_pending = [
            pending
            for pending in state["unfinished"]
            if part not in (pending, _WILDCARD)
        ]
        write_marker(
            self.spark, self._marker, state | {"unfinished": [*other_pending, part]}
        )
        yield
        write_marker(
            self.spark, self._marker, {"unfinished": other_pending, "previous": None}
        )
        if backup_dir:
            fs, jvm_path = hadoop_path(self.spark, backup_dir)
            fs.delete(jvm_path, True)

    @property
    def _marker(self) -> str:
        return join_path(self.folder, f"_{self.name}.state.json")

    def _state(self) -> dict:
        """Read the state marker, treating all parts as unfinished if it is truncated."""
        default_pending = [_WILDCARD] if exists(self.spark, self._marker) else []
        return read_marker(self.spark, self._marker) or {
            "unfinished": default_pending,
            "previous": None,
        }
