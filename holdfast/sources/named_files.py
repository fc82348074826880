"""Write any number of text files with custom names, each directly from the task that holds its rows.

Spark's built-in writers choose their own file names, so custom names cost one driver-side rename per file. This
data source lets the tasks name the files instead. Each task attempt writes temporary files, records their target
paths in a journal, and renames them when it has finished. Each file therefore appears atomically, and a retry
replaces the output of the previous attempt. If the job fails, the journals list the files to roll back.
"""

import json
import pickle
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    concat_ws,
    monotonically_increasing_id,
    row_number,
    when,
)
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from holdfast.sources.filesystem import resolve_filesystem, tasks_can_open
from holdfast.sources.storage import Folder

_registration_lock = threading.Lock()


def write_files(
    df: DataFrame,
    key_columns: Sequence[str],
    root: str,
    name_fn: Callable[..., str],
    header: str = "",
    line_end: str = "\n",
    in_pieces: bool = False,
) -> None:
    """Write each row's ``line`` to the file ``root/name_fn(*values)``, where ``values`` come from ``key_columns``.

    The rows of a file must be contiguous within one partition, and their keys must not be null. Each file starts
    with ``header``. The job fails if a target file already exists. With ``in_pieces``, each folder is one table
    made of part files, and the job fails if the folder already exists.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, root)
    lines_df = df.select(*key_columns, "line")
    staging = f"_staging-{uuid4().hex}"
    existing_names = frozenset(folder.names())
    writer = _Writer(
        folder.uri(), staging, existing_names, name_fn, header, line_end, in_pieces
    )
    if tasks_can_open(folder.create().uri()):
        # Spark resolves Python data sources through the active session, which the calling thread may not have.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        with _registration_lock:
            df_writer = lines_df.write.format(_register_data_source(spark))
        df_writer.option("writer", cloudpickle.dumps(writer).hex()).mode(
            "append"
        ).save()
    else:
        _write_and_rename(lines_df, key_columns, folder, writer)


class NamedFilesDataSource(DataSource):
    """The data source used by :func:`write_files`. Options must be strings, so the writer is passed in pickled."""

    @classmethod
    def name(cls) -> str:
        return "holdfast_named_files"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return pickle.loads(bytes.fromhex(self.options["writer"]))


@dataclass(frozen=True)
class _Writer(DataSourceArrowWriter):
    root: str
    staging: str
    older: frozenset[str]
    name_of: Callable[..., str]
    header: str
    line_end: str
    in_pieces: bool

    def path_of(self, key_values: Sequence) -> str:
        if {"", ".", ".."} & set((path := self.name_of(*key_values)).split("/")):
            raise ValueError(f"{path!r} is no path below {self.root}")
        return path

    def unit_of(self, path: str) -> str:
        """Return the path that must not already exist: the file's folder if ``in_pieces``, else the file itself."""
        return path.rpartition("/")[0] if self.in_pieces else path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        (filesystem, root), partition_id, temp_paths = (
            resolve_filesystem(self.root),
            TaskContext.get().partitionId(),
            {},
        )
        for subfolder in ("drafts", f"journals/{partition_id}"):
            filesystem.create_dir(f"{root}/{self.staging}/{subfolder}")

        def write_temp_file(
            chunks: Iterator[bytes | pa.Buffer], header: str = ""
        ) -> str:
            with filesystem.open_output_stream(
                temp_path := f"{root}/{self.staging}/drafts/{uuid4().hex}"
            ) as file:
                file.write(header.encode())
                file.writelines(chunks)
            return temp_path

        for key_values, group in groupby(self._texts(batches), itemgetter(0)):
            if (path := self.path_of(key_values)) in temp_paths:
                raise ValueError(f"the lines of {path} do not follow each other")
            temp_paths[path] = write_temp_file(map(itemgetter(1), group), self.header)

        for target in filter(self._may_be_older, set(map(self.unit_of, temp_paths))):
            self._claim(target)
        stale_paths = self._journalled(f"journals/{partition_id}") - set(temp_paths)
        journal_path = write_temp_file([json.dumps(list(temp_paths)).encode()])
        filesystem.move(
            journal_path, f"{root}/{self.staging}/journals/{partition_id}/{uuid4().hex}"
        )
        for parent in {f"{root}/{path}".rpartition("/")[0] for path in temp_paths}:
            filesystem.create_dir(parent)
        for path, temp_path in temp_paths.items():
            filesystem.move(temp_path, f"{root}/{path}")
        for path in stale_paths:
            _remove(filesystem, f"{root}/{path}")
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        _remove(*resolve_filesystem(f"{self.root}/{self.staging}"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Roll back by deleting the published files, then any folders created for them that are now empty."""
        (filesystem, root), published = resolve_filesystem(self.root), self._journalled(
            "journals"
        )
        _remove(filesystem, f"{root}/{self.staging}")
        for path in published:
            _remove(filesystem, f"{root}/{path}")
        parents = {
            path[:i] for path in published for i, char in enumerate(path) if char == "/"
        }
        targets = set(map(self.unit_of, published))
        for parent in sorted(
            (p for p in parents if p in targets or not self._may_be_older(p)),
            reverse=True,
        ):
            if not filesystem.get_file_info(
                FileSelector(f"{root}/{parent}", allow_not_found=True)
            ):
                _remove(filesystem, f"{root}/{parent}")

    def _may_be_older(self, path: str) -> bool:
        return path.partition("/")[0] in self.older

    def _claim(self, target: str) -> None:
        """Claim ``target`` with a marker, raising if it already exists and this job did not create it.

        The marker is created before the target, so it must be checked after the target to avoid a race.
        """
        (filesystem, root), marker = (
            resolve_filesystem(self.root),
            f"{self.staging}/claims/{sha256(target.encode()).hexdigest()}",
        )
        exists, claimed = (
            filesystem.get_file_info(f"{root}/{p}").type != FileType.NotFound
            for p in (target, marker)
        )
        if exists and not claimed:
            raise FileExistsError(f"{self.root}/{target}")
        filesystem.create_dir(f"{root}/{marker}")

    def _texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, pa.Buffer]]:
        """Yield ``(key values, encoded lines)`` for each group of consecutive rows in a batch that share a key."""
        for *keys, lines in (batch.columns for batch in batches if len(batch)):
            changes = np.any(
                [
                    pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                    for key in keys
                ],
                axis=0,
            )
            offsets = np.flatnonzero(np.concatenate([[True], changes, [True]])).astype(
                np.int32
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines.cast(pa.string())),
                self.line_end,
            )
            chunks = pc.binary_join_element_wise(joined, self.line_end, "")
            key_values = zip(*(key.take(offsets[:-1]).to_pylist() for key in keys))
            yield from zip(key_values, (chunk.as_buffer() for chunk in chunks))

    def _journalled(self, journal_folder: str) -> set[str]:
        (filesystem, folder), paths = (
            resolve_filesystem(f"{self.root}/{self.staging}/{journal_folder}"),
            set(),
        )
        for info in filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True, recursive=True)
        ):
            if info.is_file:
                with filesystem.open_input_stream(info.path) as journal:
                    paths.update(json.load(journal))
        return paths


def _remove(filesystem: FileSystem, path: str) -> None:
    file_type = filesystem.get_file_info(path).type
    if file_type != FileType.NotFound:
        (
            filesystem.delete_dir
            if file_type == FileType.Directory
            else filesystem.delete_file
        )(path)


@cache
def _register_data_source(spark: SparkSession) -> str:
    spark.dataSource.register(NamedFilesDataSource)
    return NamedFilesDataSource.name()


def _write_and_rename(
    lines_df: DataFrame, key_columns: Sequence[str], folder: Folder, writer: _Writer
) -> None:
    """Write with Spark's text writer and rename on the driver, for file systems that only Spark can open.

    The text writer requires a non-empty line separator.
    """
    indexed_df = lines_df.withColumn("_order", monotonically_increasing_id())
    header = when(
        row_number().over(Window.partitionBy(*key_columns).orderBy("_order")) == 1,
        writer.header,
    )
    sorted_df = indexed_df.withColumn(
        "line", concat_ws("", header, "line")
    ).sortWithinPartitions(*key_columns, "_order")
    with folder.temporary_child("_staging") as staging:
        df_writer = sorted_df.drop("_order").write.options(
            maxRecordsPerFile=0, lineSep=writer.line_end
        )
        df_writer.partitionBy(*key_columns).text((staging / "files").path)
        partitions = {
            writer.path_of(values): partition
            for values, partition in (staging / "files").partitions(key_columns)
        }
        for target in set(map(writer.unit_of, partitions)):
            if (folder / target).exists():
                raise FileExistsError((folder / target).path)
        for path, partition in partitions.items():
            partition.glob("part-*")[0].move_to(folder / path)
