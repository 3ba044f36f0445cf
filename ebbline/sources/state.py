"""Versioned storage for fitted state, shared between training and prediction.

A state directory retains every saved version, numbered from 1. The active version is used for serving.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from ebbline.errors import NotFittedError
from ebbline.sources.paths import HadoopPath
from ebbline.sources.versions import VersionedFolder


def read_state_manifest(spark: SparkSession, state_dir: str) -> dict[str, Any]:
    """Read the saved ``versions``, the active version (``in_service``, 0 if none) and the promotion ``decisions``."""
    store = VersionedFolder(spark, state_dir)
    return (
        store.manifest()
        if store.version()
        else {"versions": [], "in_service": 0, "decisions": []}
    )


@contextmanager
def new_state_version(
    spark: SparkSession, state_dir: str, activate: bool = True
) -> Iterator[HadoopPath]:
    """Yield an empty directory and publish it as the next version on success, activating it by default."""
    store = VersionedFolder(spark, state_dir)
    part = store.new_part()
    version_dir = store.root / part
    yield version_dir
    manifest = read_state_manifest(spark, state_dir)
    manifest["versions"].append({"part": part, "bytes": version_dir.size()})
    store.publish(
        manifest | {"in_service": len(manifest["versions"])} if activate else manifest
    )


def promote_version(
    spark: SparkSession, state_dir: str, version: int, rationale: dict[str, Any]
) -> None:
    """Activate a saved version for prediction and record the rationale in the same commit."""
    resolve_state_dir(spark, state_dir, version)
    manifest = read_state_manifest(spark, state_dir)
    manifest["decisions"].append({"in_service": version, **rationale})
    VersionedFolder(spark, state_dir).publish(manifest | {"in_service": version})


def resolve_state_dir(
    spark: SparkSession, state_dir: str, version: int | None = None
) -> HadoopPath:
    """Return the directory of the given or active version. Raise ``NotFittedError`` if it is missing or incomplete."""
    manifest = read_state_manifest(spark, state_dir)
    resolved_version = manifest["in_service"] if version is None else version
    if not 1 <= resolved_version <= len(manifest["versions"]):
        description = "fitted state" if version is None else f"version {version}"
        raise NotFittedError(f"{state_dir} holds no {description}; train first")
    version_info = manifest["versions"][resolved_version - 1]
    version_dir = HadoopPath(spark, state_dir) / version_info["part"]
    if not version_dir.exists() or version_dir.size() < version_info["bytes"]:
        raise NotFittedError(
            f"files are missing from the fitted state in {version_dir.location}; train again"
        )
    return version_dir


def require_artifact(version_dir: HadoopPath, name: str) -> HadoopPath:
    """Return the path of a file or table in the fitted state, raising ``NotFittedError`` if it is missing."""
    artifact_path = version_dir / name
    if not artifact_path.exists():
        raise NotFittedError(
            f"the fitted state in {version_dir.location} has no {name}"
        )
    return artifact_path
