"""Utilities for folders on any Hadoop file system and for managing the session's scratch space."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from inspect import signature
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_lock = threading.Lock()
_scope: ContextVar["Folder | None"] = ContextVar("scratch scope", default=None)


class Folder:
    """A path on a file system that Spark reads and writes. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _open(self):
        hadoop_path = _path_class(self.spark._jvm)(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._open()
        return fs.isFile(hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open()
        return fs.makeQualified(hadoop_path).toString()

    def modified_at(self) -> int:
        fs, hadoop_path = self._open()
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, hadoop_path = self._open()
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if this is a file or does not exist."""
        fs, hadoop_path = self._open()
        if not fs.isDirectory(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def files(self, skipped: str) -> Iterator[tuple[str, int]]:
        """Yield the URI and size of each file at or under this path, skipping children whose names match ``skipped``."""
        (fs, hadoop_path), root_uri = self._open(), self.uri()
        for status in fs.listStatus(hadoop_path):
            uri = status.getPath().toString()
            if uri == root_uri or not re.fullmatch(skipped, uri.rpartition("/")[2]):
                yield from (
                    Folder(self.spark, uri).files(skipped)
                    if status.isDirectory()
                    else [(uri, status.getLen())]
                )

    def glob(self, pattern: str) -> list["Folder"]:
        """Return the paths under this folder that match ``pattern``, using a single file system call."""
        fs, hadoop_path = Folder(
            self.spark, f"{escape_glob(self.path)}/{pattern}"
        )._open()
        return [
            Folder(self.spark, status.getPath().toString())
            for status in fs.globStatus(hadoop_path) or []
        ]

    def partitions(
        self, partition_by: Sequence[str]
    ) -> Iterator[tuple[list[str], "Folder"]]:
        """Yield the partition values and folder of each partition of the table at this path."""
        if not partition_by:
            yield [], self
            return
        for name in self.names():
            column, _, value = name.partition("=")
            if column == partition_by[0]:
                for nested_values, folder in (self / name).partitions(partition_by[1:]):
                    yield [
                        "" if value == _EMPTY_PARTITION else unquote(value),
                        *nested_values,
                    ], folder

    def create(self) -> "Folder":
        fs, hadoop_path = self._open()
        fs.mkdirs(hadoop_path)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist."""
        fs, hadoop_path = self._open()
        destination = _path_class(self.spark._jvm)(target.path)
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(hadoop_path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new, uniquely named subfolder, and delete it with any remaining contents on exit."""
        temp_folder = (self / f"{prefix}-{uuid4().hex}").create()
        try:
            yield temp_folder
        finally:
            fs, hadoop_path = temp_folder._open()
            fs.delete(hadoop_path, True)

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        fs, hadoop_path = (self / name)._open()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_file = self / f"_draft-{uuid4().hex}"
        fs, hadoop_path = temp_file._open()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@cache
def _path_class(jvm):
    return jvm.org.apache.hadoop.fs.Path


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines see, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


@cache
def _scratch_root(spark: SparkSession, shared: str) -> Folder:
    root = Folder(spark, f"{shared.rstrip('/')}/holdfast-{uuid4().hex}").create()
    fs, hadoop_path = root._open()
    fs.deleteOnExit(hadoop_path)
    return root


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, valid until its :func:`scratch_scope` or the application ends."""
    return f"{_scratch_folder(spark).path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data of the jobs run in this block on exit. Recommended for long-running sessions.

    Published outputs are kept. DataFrames created inside the block must not be used after it exits.
    """
    with _scratch_folder(spark).temporary_child("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def frees_scratch(job: Callable) -> Callable:
    """Decorate a job to run in a :func:`scratch_scope`.

    The job must take a SparkSession or DataFrame as its first argument and return tables stored outside scratch space.
    """

    @wraps(job)
    def wrapper(*args, **kwargs):
        first_arg = next(iter(signature(job).bind(*args, **kwargs).arguments.values()))
        with scratch_scope(
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        ):
            return job(*args, **kwargs)

    return wrapper


def _scratch_folder(spark: SparkSession) -> Folder:
    with _scratch_lock:
        return _scope.get() or _scratch_root(spark, shared_folder(spark))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back.

    Partition columns must be non-null strings. Spark stores empty partition values as null, so they
    are restored to empty strings on read.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    return read_partitioned(
        df.sparkSession.read.schema(df.schema).parquet(path), df.columns, *partition_by
    )


def read_partitioned(
    df: DataFrame, columns: list[str], *partition_by: str
) -> DataFrame:
    """Select ``columns`` from a table partitioned by non-null string columns, restoring empty partition values."""
    if not partition_by:
        return df
    return df.selectExpr(
        *[
            f"coalesce(`{c}`, '') AS `{c}`" if c in partition_by else f"`{c}`"
            for c in columns
        ]
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to scratch space and reading it back.

    The copy survives executor loss and has a known size, which Spark uses to decide whether it
    is small enough to broadcast.
    """
    return write_table(df, scratch_path(df.sparkSession, "table"))


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` variant for loop state that deletes the previous table after writing each new one."""
    state_folders: list[Folder] = []

    def materialize_state(df: DataFrame) -> DataFrame:
        state_folders.append(Folder(spark, scratch_path(spark, "state")))
        materialized_df = write_table(df, state_folders[-1].path)
        if len(state_folders) > 1:
            fs, hadoop_path = state_folders.pop(0)._open()
            fs.delete(hadoop_path, True)
        return materialized_df

    return materialize_state


def materialize_steps(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`materialize`, for a computation with materialized intermediate steps. Only the result stays on disk.

    Each step's shuffle files are deleted once it has been written, and the intermediate tables at the end.
    """
    path = scratch_path(spark, "table")
    with _shuffle_cleanup_scope(spark), scratch_scope(spark):
        return write_table(build_result(), path)


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. With nested or concurrent blocks, only the one that enabled it disables it."""
    with _scratch_lock:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            with _scratch_lock:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")
