"""Versioned outputs with atomic commits."""

from __future__ import annotations

from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from ebbline.sources.paths import HadoopPath


class VersionedFolder:
    """A directory versioned through manifests. Supports only one writer at a time.

    A writer creates new parts and then publishes a numbered manifest that references them. Readers use
    the latest manifest, so they never see uncommitted data from a failed write. Nothing is overwritten
    or deleted, so previous versions remain readable.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.root = HadoopPath(spark, location)

    @staticmethod
    def new_part() -> str:
        """Generate a unique part name."""
        return f"part-{uuid4().hex}"

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been published."""
        upper_bound = 1
        while self._manifest_path(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._manifest_path(n).exists(),
        )

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Read the manifest for ``version``, defaulting to the latest."""
        path = self._manifest_path(self.version() if version is None else version)
        if not path.exists():
            raise FileNotFoundError(
                f"{self.root.location} holds no such published version"
            )
        return path.read_json()

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit the manifest as the latest version with a single rename."""
        staging_path = self.root / f"_versions/draft-{uuid4().hex}"
        staging_path.write_json(manifest)
        staging_path.rename(self._manifest_path(self.version() + 1))

    def _manifest_path(self, version: int) -> HadoopPath:
        return self.root / f"_versions/{version:010d}.json"
