"""File system access from within Spark tasks.

Python workers have no Hadoop client, so they use PyArrow, which supports local and mounted disks, HDFS, S3,
GCS and Azure, and reads credentials from the worker's environment. When PyArrow cannot access a path, callers of
:func:`tasks_can_open` fall back to Spark's own readers and writers.
"""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem

_URI = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Hadoop URI schemes mapped to their PyArrow equivalents, where they differ.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[tuple[str, str], tuple[FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute, unescaped Hadoop path to a PyArrow file system and a path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if (scheme, authority) not in _connections:
        _connections[scheme, authority] = FileSystem.from_uri(
            f"{_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
    filesystem, root = _connections[scheme, authority]
    return filesystem, root.rstrip("/") + path


def tasks_can_open(uri: str) -> bool:
    """Return whether :func:`resolve_filesystem` finds a reachable file system. The path need not exist."""
    try:
        filesystem, path = resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True
