"""Atomic multi-table commits, so that a crash never leaves a mix of old and new data."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotecast import filesystem


@dataclass(frozen=True)
class CommitLog:
    """Commit log for an append-only directory.

    A writer saves its tables to a new version directory, then publishes a small commit record that
    references them. Readers start from a commit record, so they never see a partially written
    version and their data is never overwritten. With concurrent writers, one commit ends up latest.
    """

    spark: SparkSession
    folder: str

    def new_version(self) -> str:
        """Return a unique name for a version directory."""
        return f"version-{uuid.uuid4().hex}"

    def publish(self, record: dict) -> None:
        """Atomically write a JSON record as the latest commit."""
        commit_number = (
            max((int(name.partition("-")[0]) for name in self._names()), default=0) + 1
        )
        path = f"{self._log}/{commit_number:010}-{uuid.uuid4().hex}.json"
        filesystem.write_text_atomically(self.spark, path, json.dumps(record))

    def records(self) -> Iterator[dict]:
        """Yield the commit records, newest first."""
        for name in sorted(self._names(), reverse=True):
            yield json.loads(filesystem.first_line(self.spark, f"{self._log}/{name}"))

    def latest(self) -> dict | None:
        """Return the latest commit record, or None if the log is empty."""
        return next(self.records(), None)

    def _names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_directory(self.spark, self._log)
            if name.endswith(".json")
        ]

    @property
    def _log(self) -> str:
        return f"{self.folder}/_commits"
