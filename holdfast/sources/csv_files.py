"""Read and write CSV for exchange with other tools: UTF-8, with a header, and lossless except for empty strings.

Cells are read as strings unless a schema is given. Types are never inferred, so a label ``1`` never becomes
``1.0`` and the string ``NA`` never becomes null. A *table* is a single file or a folder of ordered part files.

External files are parsed by :mod:`holdfast.sources.csv_records`; an empty or malformed file fails the read with
its name and line number. :func:`read_back` is a faster path for files this library has just written.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    spark_partition_id,
    split,
    struct,
    to_csv,
    to_json,
    transform,
    try_url_decode,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from holdfast.errors import InputError, MissingColumnsError, require_empty
from holdfast.functions import csv_text
from holdfast.operators.ordering import row_offset
from holdfast.operators.skew import join_skewed
from holdfast.session import parallelism
from holdfast.sources.compressed import deduplicate_compressed_files
from holdfast.sources.csv_records import CsvFiles, cells_of
from holdfast.sources.manifest import COMPRESSED, list_files, relative_to
from holdfast.sources.named_files import write_files
from holdfast.sources.storage import Folder, materialize

# Most readers cannot split multiline CSV across tasks, so limit the size of each part file.
RECORDS_PER_PIECE = 500_000

# Matches the path suffix after a table name, for a single (optionally compressed) file or a part file.
TABLE_ENDING = rf"\.csv(?:{COMPRESSED}|/[^/]+)?\z"

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # This defaults to NUL, which causes NUL characters to be dropped from some quoted cells.
    "charToEscapeQuoteEscaping": '"',
}
_CELL_FORMAT = {
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EMPTY_NAME = "%"
_PIECE = r"/part-(\d+)\.csv\z"


def read_back(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read tables written by :func:`write_csv` or :func:`write_csv_tables`. A header mismatch fails the read."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new table, preserving row order across part files."""
    df.write.options(
        header=True, maxRecordsPerFile=RECORDS_PER_PIECE, **_CELL_FORMAT
    ).csv(path)


def write_csv_tables(
    df: DataFrame, by: Sequence[str], root: str, get_table_name: Callable[..., str]
) -> None:
    """Write a new table at ``root/get_table_name(*values)`` for each distinct ``by`` key, in a single job.

    The ``by`` columns are not written and must be the leading sort keys within each partition of ``df``. Each task
    writes its own part files, which avoids a shuffle and preserves row order within each table.
    """
    data_cols = [name for name in df.columns if name not in by]
    header = ",".join('"{}"'.format(name.replace('"', '""')) for name in data_cols)
    lines = df.select(
        *by,
        spark_partition_id().alias("task"),
        expr(
            f"monotonically_increasing_id() % {1 << 33} div {RECORDS_PER_PIECE} AS piece"
        ),
        to_csv(
            struct(*["`{}`".format(name.replace("`", "``")) for name in data_cols]),
            _CELL_FORMAT,
        ).alias("line"),
    )

    def build_part_path(*values: str) -> str:
        return "{}/part-{:0>5}-{:0>3}.csv".format(
            get_table_name(*values[:-2]), *values[-2:]
        )

    write_files(
        lines,
        [*by, "task", "piece"],
        root,
        build_part_path,
        f"{header}\n",
        in_pieces=True,
    )


def write_records(records: DataFrame, root: str) -> None:
    """Write, in one job, tables with different headers, each at its ``file_path``; see :func:`record_lines`."""
    write_lines(
        record_lines(records.withColumn("segments", split("file_path", "/"))), root
    )


def record_lines(records: DataFrame) -> DataFrame:
    """Format rows of ``segments, n_records, header, row_no, cells`` as input for :func:`write_lines`.

    A small table maps to a single file and a large one to a folder of part files. An empty table is represented
    by a row with a null ``row_no``.
    """
    part_segments = expr(
        f"array_append(segments, format_string('part-%05d.csv', row_no div {RECORDS_PER_PIECE}))"
    )
    header = when(
        zeroifnull("row_no") % RECORDS_PER_PIECE == 0, csv_text.format_record("header")
    )
    return records.select(
        when(col("n_records") > RECORDS_PER_PIECE, part_segments)
        .otherwise(col("segments"))
        .alias("segments"),
        col("row_no").alias("order"),
        concat_ws("\n", header, csv_text.format_record("cells")).alias("line"),
    )


def write_lines(lines: DataFrame, root: str) -> None:
    """Write each ``line``, sorted by ``order``, to a new file under ``root`` at the path given by ``segments``.

    Segments are escaped to prevent path traversal and hidden files.
    """
    with_path_df = lines.withColumn("path", to_json("segments"))
    sorted_df = with_path_df.repartition(
        parallelism(lines.sparkSession), "path"
    ).sortWithinPartitions("path", "order")
    write_files(
        sorted_df,
        ["path"],
        root,
        lambda path: "/".join(map(to_file_name, json.loads(path))),
    )


def read_folder(spark: SparkSession, root: str, pattern: str = "") -> CsvFiles:
    """Read files under ``root`` matching ``pattern``, including empty ones. ``file_path`` is relative to ``root``."""
    return CsvFiles.read(list_files(spark, [root], pattern)).with_columns(
        file_path=relative_to(Folder(spark, root))
    )


def read_written(spark: SparkSession, root: str) -> CsvFiles:
    """Read tables written under ``root`` by :func:`write_records`, restoring their paths and row numbers."""
    segments = transform(
        split(regexp_replace("file_path", _PIECE, ""), "/"), _from_file_name
    )
    part_index = regexp_extract("file_path", _PIECE, 1).try_cast("bigint")
    return read_folder(spark, root, r"\.csv\z").with_columns(
        segments=segments,
        file_path=array_join(segments, "/"),
        rows_before=zeroifnull(part_index) * RECORDS_PER_PIECE,
    )


def read_tables(
    spark: SparkSession,
    paths: Sequence[str],
    table: Mapping[str, Column],
    pattern: str = "",
) -> CsvFiles:
    """Read files under ``paths`` matching ``pattern`` and number their records per table.

    ``table`` maps the columns that identify a table to expressions over ``file_path``. Part files are ordered by a
    natural sort of their names. An empty or malformed file raises an error. If a file exists both compressed and
    uncompressed, only the uncompressed copy is read.
    """
    csv = (
        CsvFiles.read(deduplicate_compressed_files(list_files(spark, paths, pattern)))
        .strict()
        .with_columns(**table)
    )
    natural_sort_key = regexp_replace(
        regexp_replace("file_path", r"\d+", "0" * 19 + "$0"), r"0*(\d{20,})", "$1"
    )
    offset = row_offset(
        "n_records", list(table), [natural_sort_key, "file_path"]
    ).alias("rows_before")
    part_offsets = materialize(
        csv.files.select("file_path", col("n_records").alias("size"), offset)
    )
    return CsvFiles(
        csv.files,
        join_skewed(
            csv.chunks, part_offsets, ["file_path"], "size", ["first_row"]
        ).drop("size"),
    )


def require_header(csv: CsvFiles, required: Sequence[str]) -> CsvFiles:
    """Return ``csv``, or raise ``MissingColumnsError`` listing the files that lack a required column."""
    missing_cols = array_except(lit(list(required)), coalesce("header", array())).alias(
        "missing"
    )
    invalid_files = csv.files.select("file_path", missing_cols).where(
        "size(missing) > 0"
    )
    require_empty(invalid_files, MissingColumnsError, "files lack required columns")
    return csv


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return a table's header and a DataFrame of its records with columns ``row_no`` and ``cells``."""
    csv = read_tables(spark, [path], {})
    headers = [
        row.header
        for row in csv.files.where("header IS NOT NULL")
        .select("header")
        .distinct()
        .take(2)
    ]
    if len(headers) != 1:
        raise InputError(
            f"{path}: "
            + (
                f"its pieces have different headers, {headers}"
                if headers
                else "no header"
            )
        )
    return headers[0], csv.records().select("row_no", cells_of().alias("cells"))


def read_csv_in_order(
    spark: SparkSession, path: str, position: str = "row_no"
) -> DataFrame:
    """Read a table with row numbers in column ``position`` and data columns named by :func:`column_names`."""
    header, records = read_records(spark, path)
    if position in header:
        raise InputError(f"{path} has a column {position} of its own")
    columns = [
        col("cells")[index].alias(name)
        for index, name in enumerate(column_names(header))
    ]
    return records.select(col("row_no").alias(position), *columns)


def column_names(header: Sequence[str]) -> list[str]:
    """Disambiguate empty or duplicate header names (ignoring case) by appending the column index, as in ``_c0``."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if name and lowercase_names.index(name.lower()) == index
            else f"{name}_c{index}"
        )
        for index, name in enumerate(header)
    ]


def to_file_name(value: str) -> str:
    """Percent-encode a string as a single, non-hidden path segment. Names that need no escaping are unchanged."""
    return (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(value, safe=""))
        or _EMPTY_NAME
    )


def file_name(value: Column) -> Column:
    """Return the Column expression equivalent of :func:`to_file_name`."""
    name = url_encode(value)
    for form_encoded, replacement in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        name = replace(name, lit(form_encoded), lit(replacement))
    escaped_name = regexp_replace(regexp_replace(name, r"\A\.", "%2E"), r"\A_", "%5F")
    return when(value == "", _EMPTY_NAME).otherwise(escaped_name)


def from_file_name(name: str) -> str:
    """Decode a name encoded by :func:`to_file_name`."""
    return "" if name == _EMPTY_NAME else unquote(name)


def extract_name_from_path(
    pattern: str, group: int = 1, path: Column | str = "file_path"
) -> Column:
    """Extract a capture group of ``pattern`` from ``path`` and reverse its :func:`to_file_name` encoding."""
    return _from_file_name(regexp_extract(path, pattern, group))


def scanned_path() -> Column:
    """Return the decoded source file path of a :func:`read_back` row. Spark reports it as a percent-encoded URI."""
    return _unescape(col("_metadata.file_path"))


def _from_file_name(name: Column) -> Column:
    return when(name == _EMPTY_NAME, "").otherwise(_unescape(name))


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
