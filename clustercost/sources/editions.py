"""Replace a dataset atomically by publishing a new version alongside the previous ones.

Overwriting a folder deletes the old data before the new data is committed. Instead, a writer
writes to a new numbered folder and adds a publish marker last. Readers see either the old version
or the complete new one, and a failed run leaves only an unmarked folder that readers ignore.
Versions are never deleted; expire old ones with the storage system's retention policy. Concurrent
writers are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clustercost.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_VERSION_PATH_PATTERN = re.compile(
    rf"(.*/v([0-9]{{6,}})(?:-({_LABEL_PATTERN}))?)(?:/{_PUBLISHED_MARKER})?"
)


@dataclass(frozen=True, order=True)
class DatasetVersion:
    """An immutable version of a dataset, with the label assigned by its writer."""

    number: int
    label: str
    path: str


def _list_versions(
    spark: SparkSession, folder: str, pattern: str
) -> list[DatasetVersion]:
    matches = (
        _VERSION_PATH_PATTERN.fullmatch(path)
        for path in files.glob_paths(spark, folder, pattern)
    )
    return sorted(
        DatasetVersion(int(match[2]), match[3] or "", match[1])
        for match in matches
        if match
    )


def list_published_versions(spark: SparkSession, folder: str) -> list[DatasetVersion]:
    """List the published versions under ``folder``, oldest first."""
    return _list_versions(spark, folder, f"v*/{_PUBLISHED_MARKER}")


def list_published_datasets(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the folders in ``parent`` that contain a published version."""
    versions = _list_versions(spark, parent, f"*/v*/{_PUBLISHED_MARKER}")
    return sorted({version.path.split("/")[-2] for version in versions})


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if there is none."""
    versions = list_published_versions(spark, folder)
    return versions[-1].path if versions else folder


@contextmanager
def new_edition(spark: SparkSession, folder: str, label: str = "") -> Iterator[str]:
    """Yield the output path for a new version, and publish it if the block exits without error."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'")
    number = 1 + max(
        (version.number for version in _list_versions(spark, folder, "v*")), default=0
    )
    path = f"{folder}/v{number:06d}" + (f"-{label}" if label else "")
    yield path
    files.create_marker(spark, f"{path}/{_PUBLISHED_MARKER}")
