"""Dataset folders: ``<root>/<dataset>/`` with a CSV table per split, such as ``train.csv`` or ``train.csv.gz``.

The root is either a plain folder or the output of a job, whose current version is then read.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from holdfast.errors import InputError, require_empty
from holdfast.operators.mixing import explode_matching_names, union_by_name
from holdfast.session import run_concurrently
from holdfast.sources import csv_files
from holdfast.sources.csv_files import to_file_name
from holdfast.sources.csv_records import CsvFiles, select_columns
from holdfast.sources.manifest import COMPRESSED
from holdfast.sources.outputs import Output
from holdfast.sources.storage import Folder

_SUFFIX = ".csv"
_IDS_PER_SPLIT = 10**15
_SPLIT_NAME = re.compile(rf"(.*)\.csv(?:{COMPRESSED})?", re.DOTALL)
_SPLIT_FILE = rf"/([^/]+)/([^/]+){csv_files.TABLE_ENDING}"
_POSITION = "position in the file"


def write_dataset(examples_df: DataFrame, root: str, name: str) -> None:
    """Write each ``split`` of one dataset without a shuffle. Row order is not guaranteed."""
    write_datasets(examples_df, root, {name: lit(True)})


def write_datasets(
    examples_df: DataFrame,
    root: str,
    dataset_filters: Mapping[str, Column],
    sort_cols: Sequence[str] = (),
    hidden: Sequence[str] = (),
) -> None:
    """Write several datasets, each containing the rows that match its condition in ``dataset_filters``.

    Each split is sorted by ``sort_cols`` and written without the ``hidden`` columns. A row that belongs
    to several datasets is shuffled once, and only duplicated after the shuffle.
    """
    df = (
        examples_df.repartitionByRange("split", *sort_cols)
        if sort_cols
        else examples_df
    )
    df = df.withColumn(
        "in_dataset", explode_matching_names(dataset_filters)
    ).withColumn("in_split", col("split"))
    df = df.sortWithinPartitions("in_dataset", "in_split", *sort_cols)
    csv_files.write_csv_tables(
        df.drop(*hidden), ["in_dataset", "in_split"], root, _split_path
    )
    for name in dataset_filters:
        (Folder(examples_df.sparkSession, root) / to_file_name(name)).create()


def split_paths(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Map each split of dataset ``name`` to its path, preferring uncompressed files. Empty datasets have no splits."""
    folder = Folder(spark, Output(spark, root).current()) / to_file_name(name)
    if not folder.exists():
        raise FileNotFoundError(f"{root} has no dataset {name}")
    paths = {}
    for match in filter(None, map(_SPLIT_NAME.fullmatch, folder.names())):
        paths.setdefault(csv_files.from_file_name(match[1]), (folder / match[0]).path)
    return paths


def read_back_dataset(
    spark: SparkSession, root: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset just written by :func:`write_dataset`, deriving ``split`` from the file names."""
    paths = split_paths(spark, root, name) or {"": []}
    split_dfs = {
        split: csv_files.read_back(spark, path, schema) for split, path in paths.items()
    }
    return union_by_name(
        df.withColumn("split", lit(split)) for split, df in split_dfs.items()
    )


def read_split_files(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    splits: Sequence[str] = (),
    required: bool = False,
) -> CsvFiles:
    """Read ``splits`` (default: all) of the named datasets in one scan, adding ``folder`` and ``split`` columns."""
    paths = []
    for name in names:
        paths_by_split = split_paths(spark, root, name)
        if required and (
            missing_splits := [split for split in splits if split not in paths_by_split]
        ):
            raise FileNotFoundError(
                f"{root} has no {_split_path(name, missing_splits[0])}"
            )
        paths += [
            path
            for split, path in paths_by_split.items()
            if split in splits or not splits
        ]
    table_key_cols = {
        "folder": csv_files.extract_name_from_path(_SPLIT_FILE, 1),
        "split": csv_files.extract_name_from_path(_SPLIT_FILE, 2),
    }
    return csv_files.read_tables(spark, paths, table_key_cols)


def read_dataset(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | str,
    splits: Sequence[str] = (),
) -> DataFrame:
    """Read a dataset's ``schema`` columns by name, plus ``split`` and ``row_no``. Missing columns are null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [field for field in fields if field.name not in ("split", "row_no")]
    df = select_columns(
        read_split_files(spark, root, [name], splits),
        [field.name for field in fields],
        "split",
    )
    return df.select(
        *[col(f"`{field.name}`").cast(field.dataType) for field in fields],
        "split",
        "row_no",
    )


def read_dataset_as_text(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read every split of a dataset with :func:`read_examples` and union them, keeping all columns."""
    paths_by_split = split_paths(spark, root, name)
    if not paths_by_split:
        raise FileNotFoundError(f"dataset {name} in {root} has no split files")
    readers = [
        partial(read_examples, spark, path, index * _IDS_PER_SPLIT)
        for index, path in enumerate(paths_by_split.values())
    ]
    return union_by_name(
        df.withColumn("split", lit(split))
        for split, df in zip(paths_by_split, run_concurrently(spark, *readers))
    )


def read_examples(spark: SparkSession, path: str, first: int = 0) -> DataFrame:
    """Read one table as string columns with an integer ``example_id``.

    If the file has no ``example_id`` column, rows are numbered in file order starting at ``first``.
    """
    df = csv_files.read_csv_in_order(spark, path, _POSITION)
    example_id = (
        col("example_id") if "example_id" in df.columns else col(_POSITION) + first
    )
    if "example_id" in df.columns:
        invalid_ids_df = df.where(example_id.try_cast("bigint").isNull()).select(
            "example_id"
        )
        require_empty(
            invalid_ids_df, InputError, f"{path}: example_id must be a whole number"
        )
    return df.withColumn("example_id", example_id.cast("bigint")).drop(_POSITION)


def _split_path(name: str, split: str) -> str:
    return f"{to_file_name(name)}/{to_file_name(split)}{_SUFFIX}"
