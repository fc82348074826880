"""Versioned outputs that a rerun replaces atomically, without deleting earlier data.

A job writes to the next numbered folder of its output (``v00001``, ``v00002``, ...) and adds a
completion marker once everything is written. Readers use the latest complete version, so a job that
fails partway leaves the previous version current. Expiring old versions is up to the output's owner.
"""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import InputError
from holdfast.session import run_concurrently
from holdfast.sources.storage import Folder, write_table

Tables = dict[str, DataFrame]
"""A job's return value: the tables it wrote, keyed by name."""

_MARKER = "_COMPLETE"
_VERSION = re.compile(r"v(\d{5,})")


class Output:
    """A versioned output folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def _numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, self.folder.names())
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:05d}"

    def versions(self) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield the path and metadata (``notes``) of each complete version, latest first."""
        for version in map(self._version, self._numbers()):
            if (version / _MARKER).exists():
                yield version.path, json.loads(version.read_text(_MARKER))

    def complete_paths(self) -> list[str]:
        """Return the paths of all complete versions without reading their markers."""
        return [
            marker.path.rpartition("/")[0]
            for marker in self.folder.glob(f"v[0-9]*/{_MARKER}")
        ]

    def current(self) -> str:
        """Return the path of the latest complete version, or of the folder itself if it is unversioned."""
        for path, _ in self.versions():
            return path
        if self._numbers():
            raise FileNotFoundError(
                f"{self.folder.path} has no completely written version"
            )
        return self.folder.path

    def finished(self, **notes: Any) -> str | None:
        """Return the latest complete version's path for reuse if its metadata matches ``notes``, else ``None``."""
        for path, stored_notes in self.versions():
            return path if stored_notes == json.loads(json.dumps(notes)) else None
        return None

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[str]:
        """Yield the path for the next version, and mark it complete if the block succeeds."""
        version = self._version(max(self._numbers(), default=0) + 1)
        yield version.path
        version.write_text(_MARKER, json.dumps(notes))

    def apart_from(self, inputs: Iterable[DataFrame]) -> "Output":
        """Return this output, or raise if any of ``inputs`` is read from it."""
        prefix = _strip_slashes_after_scheme(self.folder.uri()) + "/"
        for df in inputs:
            if any(
                f"{_strip_slashes_after_scheme(unquote(file))}/".startswith(prefix)
                for file in df.inputFiles()
            ):
                raise InputError(f"the output {self.folder.path} is also an input")
        return self


def version_number(path: str) -> int:
    """Parse the version number from ``path``. Version numbers increase monotonically but may have gaps."""
    return int(_VERSION.fullmatch(path.rpartition("/")[2])[1])


def write_tables(folder: str, **tables: DataFrame) -> Tables:
    """Write the tables concurrently as Parquet, each under its name, and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def fingerprint(*tables: DataFrame) -> list[str]:
    """Return a content digest of each table, independent of row order, for detecting stale outputs."""

    def compute_digest(df: DataFrame) -> str:
        hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in df.columns)
        return "{}:{}".format(
            *df.selectExpr(
                "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0)))"
            ).first()
        )

    return run_concurrently(
        tables[0].sparkSession, *[partial(compute_digest, df) for df in tables]
    )


def _strip_slashes_after_scheme(uri: str) -> str:
    return re.sub(r"\A([^:/]+):/+", r"\1:", uri)
