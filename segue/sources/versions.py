"""Atomic, versioned publishing of multiple Parquet folders."""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from segue.sources.filesystem import create_json_file, exists, read_json_file


class ChangeId(NamedTuple):
    """Idempotency key for a change. ``number`` increases monotonically within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """The folders that make up a published snapshot. Version 0 is the initial empty state."""

    number: int = 0
    folders: tuple[str, ...] = ()
    applied: dict[str, int] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)

    def includes(self, change_id: ChangeId) -> bool:
        return self.applied.get(change_id.source, -1) >= change_id.number

    def emptied(self) -> "Version":
        """Return an empty version with the same number, to use as the base of a full overwrite."""
        return Version(self.number)


class VersionedFolder:
    """A versioned folder in which readers only see fully committed versions.

    A writer writes to a new ``draft`` folder and then publishes a small numbered manifest that
    references it. A failed job leaves only an unreferenced draft. Published data is never
    modified or deleted, so older versions remain readable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def latest(self) -> Version:
        # Version numbers are contiguous, so an exponential search avoids listing a long history.
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._is_published(n)
        )
        return self.version(latest_number) if latest_number else Version()

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if none has been published."""
        latest = self.latest()
        if not latest.number:
            raise FileNotFoundError(f"nothing complete has been written to {self.root}")
        return latest

    def version(self, number: int) -> Version:
        if not self._is_published(number):
            raise FileNotFoundError(f"{self.root} has no version {number}")
        manifest = read_json_file(self.spark, self._manifest(number))
        folders = tuple(f"{self.root}/{name}" for name in manifest["folders"])
        return Version(number, folders, manifest["applied"], manifest["details"])

    def draft(self) -> str:
        return f"{self.root}/data-{uuid.uuid4().hex}"

    def publish(
        self,
        base: Version,
        folders: Sequence[str],
        change_id: ChangeId | None = None,
        **details: Any,
    ) -> Version:
        """Publish the version after ``base``, raising ``FileExistsError`` on a write conflict."""
        applied = base.applied | dict([change_id] if change_id else [])
        version = Version(base.number + 1, tuple(folders), applied, details)
        relative_paths = [folder.removeprefix(f"{self.root}/") for folder in folders]
        manifest = {"folders": relative_paths, "applied": applied, "details": details}
        create_json_file(self.spark, self._manifest(version.number), manifest)
        return version

    def _is_published(self, number: int) -> bool:
        return exists(self.spark, self._manifest(number))

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"
