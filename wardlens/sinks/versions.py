"""Versioned output that is replaced by committing a new version instead of overwriting files.

Each write goes to its own directory and becomes visible once an empty commit marker with the same name is created.
An interrupted run therefore leaves the previous output intact, and readers never see partial results. Nothing is
renamed or deleted, which also suits object stores. Old directories remain until an external retention policy removes
them; :meth:`VersionedFolder.superseded` lists them.
"""

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlens.sinks.files import list_names, write_text

COMMIT_MARKER_DIR = "_published"


class Version(NamedTuple):
    """A single write covering the version or batch numbers from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    token: str

    @classmethod
    def parse(cls, name: str) -> "Version":
        first, last, token = name.split("-")
        return cls(int(first), int(last), token)

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}-{self.token}"


def _get_active_versions(versions: Iterable[Version]) -> list[Version]:
    """Return the versions that have not been superseded, oldest first."""
    active_versions = []
    for version in sorted(
        versions, key=lambda version: (version.first, -version.last, version.token)
    ):
        if not active_versions or version.last > active_versions[-1].last:
            active_versions.append(version)
    return active_versions


class VersionedFolder:
    """Track the versions under ``root`` at open time, plus those this instance commits. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.published = [
            Version.parse(name)
            for name in list_names(spark, f"{self.root}/{COMMIT_MARKER_DIR}")
        ]
        self._live = _get_active_versions(self.published)

    @property
    def last(self) -> int:
        """The highest committed version or batch number, or -1 if there is none."""
        return self._live[-1].last if self._live else -1

    def path(self, version: Version) -> str:
        return f"{self.root}/{version.name}"

    def live(self) -> list[Version]:
        """Return the active versions, oldest first. Raise ``FileNotFoundError`` if there are none."""
        if not self._live:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self._live

    def publish(self, first: int, last: int, write_fn: Callable[[str], None]) -> str:
        """Write a new version directory with ``write_fn``, commit it, and return its path."""
        version = Version(first, last, uuid.uuid4().hex)
        write_fn(self.path(version))
        write_text(self.spark, self._marker(version), "")
        self.published.append(version)
        self._live = _get_active_versions([*self._live, version])
        return self.path(version)

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Commit a version that supersedes all earlier versions."""
        return self.publish(0, self.last + 1, write_fn)

    def current(self) -> str:
        """Return the path of the latest version."""
        return self.path(self.live()[-1])

    def superseded(self) -> list[str]:
        """Return the directories and commit markers that new readers and restarted writers no longer need."""
        obsolete = sorted(
            version
            for version in set(self.published) - set(self._live)
            if version.last < self.last
        )
        return [
            path
            for version in obsolete
            for path in (self.path(version), self._marker(version))
        ]

    def _marker(self, version: Version) -> str:
        return f"{self.root}/{COMMIT_MARKER_DIR}/{version.name}"


def write_table(rows: DataFrame, root: str) -> DataFrame:
    """Replace the Parquet table at ``root`` with ``rows`` and return a DataFrame backed by the written files."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        VersionedFolder(spark, root).replace(rows.write.parquet)
    )


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a table written by :func:`write_table`."""
    return spark.read.parquet(VersionedFolder(spark, root).current())
