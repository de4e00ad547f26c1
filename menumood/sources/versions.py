"""Versioned storage that publishes a set of tables atomically.

Each draft is written to a new subdirectory that is not yet visible to readers, and is published by
creating an empty marker file with the same name. This involves no rename and no content that could
be partially written, so it is also atomic on object stores. Nothing is overwritten or deleted, so
readers keep a consistent snapshot of the version they opened.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from menumood.sources import files


class Version(NamedTuple):
    """A draft or published version, with its tables stored in ``folder``."""

    number: int
    folder: str


class VersionStore:
    """Manage the versions in a directory. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def published(self) -> list[Version]:
        """List the published versions, oldest first."""
        return self._listed("_published")

    def abandoned(self) -> list[Version]:
        """List the drafts that can no longer be published and are safe to delete."""
        published = self.published()
        latest_number = published[-1].number if published else 0
        return [
            v
            for v in self._listed("versions")
            if v.number <= latest_number and v not in published
        ]

    def get(self, number: int | None = None) -> Version:
        """Return published version ``number``, defaulting to the latest."""
        matches = [
            version for version in self.published() if number in (None, version.number)
        ]
        if not matches:
            version_label = "version" if number is None else f"version {number}"
            raise FileNotFoundError(f"{self.folder} has no published {version_label}")
        return matches[-1]

    def draft(self, number: int | None = None) -> Version:
        """Return a draft with a unique path for version ``number``, defaulting to the next version."""
        number = self._checked(number)
        return Version(number, f"{self.folder}/versions/{number:d}-{uuid.uuid4().hex}")

    def publish(self, draft: Version) -> None:
        """Publish a fully written ``draft`` as the latest version. Raise if it has been superseded."""
        self._checked(draft.number)
        files.touch(
            self.spark, f"{self.folder}/_published/{draft.folder.rpartition('/')[2]}"
        )

    def _checked(self, number: int | None) -> int:
        latest_number = max((version.number for version in self.published()), default=0)
        if number is not None and number <= latest_number:
            raise ValueError(
                f"version {number} cannot follow version {latest_number} of {self.folder}"
            )
        return number or latest_number + 1

    def _listed(self, subfolder: str) -> list[Version]:
        pattern = f"{files.escape_glob(self.folder)}/{subfolder}/[0-9]*-*"
        names = files.glob_names(self.spark, pattern)
        return sorted(
            Version(int(n.split("-")[0]), f"{self.folder}/versions/{n}") for n in names
        )
