"""Strict, lossless reader for CSV files of any size, each with its own header.

Spark's CSV reader silently repairs malformed files, and reads a multiline file in a single task. This reader
splits a large file into chunks and folds over their summaries to find the last record boundary in each. Tasks
then read from one boundary to the next, so no text is materialized or shuffled. An unclosed quote is detected
from the summaries alone, and the text after it is not read again.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    get,
    isnull,
    lag,
    lit,
    transform,
    when,
    zip_with,
)

from holdfast.errors import MalformedFileError, require_empty
from holdfast.functions import csv_text
from holdfast.functions.text import null_if_empty, null_to_empty
from holdfast.operators.ordering import row_offset
from holdfast.sources import byte_ranges, compressed
from holdfast.sources.manifest import Manifest
from holdfast.sources.storage import materialize

RECORDS_PER_SLICE = 2048
# Texts with more records than this are repartitioned across tasks before their cells are parsed.
LARGE_RECORD_COUNT = 10_000

_FILE_COLUMNS = ["file_path", "header", "status", "n_records", "n_short", "fault_line"]
_CHUNK_KEY = ["file_path", "start"]

# Parser states a chunk can start in, and a prefix that reaches each state from the end of a line.
_MAY_OPEN_QUOTE, _IN_PLAIN_CELL, _IN_QUOTES = range(3)
_STATE_PREFIXES = (b"\n", b"\na", b'\n"a')
_TOKENS = rb'(?:[^"\n]++|(?<=[,\n])"(?:[^"]++|"")*+"|(?<![,\n])")*+'
_LINE = re.compile(_TOKENS)
_WHOLE_LINES = re.compile(rb"(?:%s\n)*+" % _TOKENS)


@dataclass(frozen=True)
class CsvFiles:
    """CSV files that have been validated and split into records.

    ``files`` holds each file's ``file_path``, ``header`` and ``status``. The status is ``ok``, ``empty`` (no header),
    or the first error, found at ``fault_line``: ``open_quote``, ``wide_record``, ``not_utf8`` or ``long_record``.
    A truncated or corrupt compressed file has status ``bad_compression`` and no header, records or line number.
    ``n_records`` counts the records before any error, and ``n_short`` counts those with fewer cells than the
    header, which is allowed. ``chunks`` has the same columns, plus a batch of consecutive ``records`` and its
    starting row number, ``first_row``.
    """

    files: DataFrame
    chunks: DataFrame

    @classmethod
    def from_texts(cls, texts_df: DataFrame) -> "CsvFiles":
        """Parse rows of ``(file_path, csv_text)`` in a single pass."""
        contents_df = texts_df.select(
            "file_path", null_to_empty("csv_text").alias("text")
        )
        validated_df = materialize(
            _validate_whole_files(_with_initial_parse_state(contents_df)).select(
                *_FILE_COLUMNS, "first_row", "records"
            )
        )
        is_large = col("n_records") > LARGE_RECORD_COUNT
        return cls(
            validated_df.select(*_FILE_COLUMNS),
            validated_df.where(~is_large).union(
                _rebalance_chunks(validated_df.where(is_large))
            ),
        )

    @classmethod
    def read(cls, manifest: Manifest) -> "CsvFiles":
        """Read every file in ``manifest``. Only validation results are materialized; records are read lazily."""
        manifest, corrupt_df = compressed.decompress_files(manifest)
        columns = [*_FILE_COLUMNS, "start", "end", "first_row"]
        validated_df = _validate_whole_files(
            _with_text(
                manifest, _with_initial_parse_state(byte_ranges.small_files(manifest))
            )
        ).select(columns)
        if byte_ranges.has_large_files(manifest):
            validated_df = validated_df.union(
                _validate_chunked_files(
                    _with_text(manifest, _align_ranges_to_records(manifest))
                ).select(columns)
            )
        zero_exprs = [f"0L AS {name}" for name in ("n_records", "n_short", "start")]
        unreadable_df = corrupt_df.selectExpr(
            "file_path", "'bad_compression' AS status", *zero_exprs
        )
        results_df = materialize(
            validated_df.unionByName(unreadable_df, allowMissingColumns=True)
        )
        valid_df = _with_text(
            manifest,
            _with_initial_parse_state(
                results_df.where("status = 'ok' AND n_records > 0")
            ),
        )
        chunks_df = _split_records(valid_df).select(
            *_FILE_COLUMNS, "first_row", "records"
        )
        return cls(results_df.where("start = 0").select(*_FILE_COLUMNS), chunks_df)

    def where(self, condition: Column | str) -> "CsvFiles":
        return CsvFiles(self.files.where(condition), self.chunks.where(condition))

    def with_columns(self, **columns: Column) -> "CsvFiles":
        """Add or replace file-level metadata columns."""
        return CsvFiles(
            self.files.withColumns(columns), self.chunks.withColumns(columns)
        )

    def strict(self) -> "CsvFiles":
        """Return ``self``, or raise with the path, status and line number of empty or malformed files."""
        invalid_df = self.files.where("status != 'ok'").select(
            "file_path", "status", "fault_line"
        )
        require_empty(
            invalid_df.orderBy(isnull("fault_line"), "file_path"),
            MalformedFileError,
            "malformed CSV",
        )
        return self

    def records(self) -> DataFrame:
        """Return each ``record`` of the valid files, with its ``row_no`` and file-level metadata.

        Row numbers start at 0, or at ``rows_before`` for a later part file of a table.
        """
        offset = col("rows_before") if "rows_before" in self.chunks.columns else 0
        # With an inner explode, the optimizer would infer a filter that splits the records a second time.
        exploded_df = self.chunks.where("status = 'ok'").selectExpr(
            "*", "posexplode_outer(records) AS (place, record)"
        )
        numbered_df = exploded_df.where("first_row + place >= 0").withColumn(
            "row_no", expr("first_row + place") + offset
        )
        return numbered_df.drop("records", "first_row", "place")


def cells_of(record_col: str = "record") -> Column:
    """Parse a record into values aligned with ``header``. Empty or missing cells become null."""
    values = transform(csv_text.parse_cells(record_col), null_if_empty)
    return zip_with("header", values, lambda _, value: value)


def get_cell_by_name(name: Column) -> Column:
    """Return the value in ``cells`` for the first ``header`` column called ``name``, or null if there is none."""
    return get("cells", array_position("header", name).cast("int") - 1)


def select_columns(
    csv: CsvFiles, names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, ``row_no`` and the named CSV columns from every record.

    A duplicate header name resolves to its first occurrence. Missing columns are null.
    """
    indices = transform(
        lit(list(names)), lambda name: array_position("header", name).cast("int") - 1
    )
    records_df = (
        csv.with_columns(slots=indices)
        .records()
        .withColumn("raw", csv_text.split_raw_cells("record"))
    )
    selected_cells = transform(
        transform("slots", lambda index: get("raw", index)), csv_text.unquote
    )
    values_df = records_df.withColumn(
        "values", transform(selected_cells, null_if_empty)
    )
    return values_df.select(
        *passthrough_cols,
        "row_no",
        *[col("values")[index].alias(name) for index, name in enumerate(names)],
    )


class _ChunkSummary(NamedTuple):
    """Parse summary of a chunk.

    ``cut`` is the offset just after the last record that ends in the chunk, and ``cut_lines`` is the chunk's
    line count up to that offset.
    """

    next_state: int
    n_lines: int
    cut: int | None
    cut_lines: int
    blank: bool


def _rebalance_chunks(chunks_df: DataFrame) -> DataFrame:
    offsets_df = chunks_df.withColumn(
        "first_row",
        expr(f"explode(sequence(first_row, n_records, {RECORDS_PER_SLICE}))"),
    )
    slices_df = offsets_df.withColumn(
        "records", expr(f"slice(records, int(first_row) + 2, {RECORDS_PER_SLICE})")
    )
    return slices_df.repartition("file_path", "first_row")


def _with_initial_parse_state(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.selectExpr(
        "*", "1L AS line", "string(NULL) AS fault", "true AS may_hold_header"
    )


def _summarise_chunk(data: bytes, start: int, state: int) -> _ChunkSummary:
    body = data if start else data.removeprefix(BOM_UTF8)
    text = _STATE_PREFIXES[state] + body
    records_end = _WHOLE_LINES.match(text, 1).end()
    if not _LINE.fullmatch(text, records_end):
        state = _IN_QUOTES
    else:
        state = (
            _IN_PLAIN_CELL
            if _LINE.fullmatch(text[records_end - 1 :] + b'"', 1)
            else _MAY_OPEN_QUOTE
        )
    boundary = (
        start + len(data) - (len(text) - records_end) if records_end > 1 else None
    )
    return _ChunkSummary(
        state,
        data.count(b"\n"),
        boundary,
        text.count(b"\n", 1, records_end),
        not body.strip(b"\r\n"),
    )


def _align_ranges_to_records(manifest: Manifest) -> DataFrame:
    """Split large files into byte ranges aligned to record boundaries, each with its starting ``line``.

    A range with a known ``fault`` is truncated to zero length.
    """
    summary_schema = "n_lines int, cut bigint, cut_lines int, blank boolean"
    ordered_window = Window.partitionBy("file_path").orderBy("start")
    boundary_cols = {
        "end": expr("if(at_end, end, cut)"),
        "line": 1 + row_offset("n_lines", ["file_path"], ["start"]) + col("cut_lines"),
        "may_hold_header": count_if(~col("blank")).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        == 0,
    }
    boundaries_df = byte_ranges.propagate_chunk_states(
        manifest, len(_STATE_PREFIXES), _summarise_chunk, summary_schema
    ).withColumns(boundary_cols)
    start_cols = {
        "start": lag("end", 1, 0).over(ordered_window),
        "line": lag("line", 1, 1).over(ordered_window),
        "may_hold_header": lag("may_hold_header", 1, True).over(ordered_window),
    }
    fault_expr = (
        f"CASE WHEN at_end AND state = {_IN_QUOTES} THEN 'open_quote' "
        f"WHEN end - start > {byte_ranges.MAX_RANGE_BYTES + byte_ranges.CHUNK_BYTES} THEN 'long_record' END"
    )
    ranges_df = (
        boundaries_df.where("end IS NOT NULL")
        .withColumns(start_cols)
        .withColumn("fault", expr(fault_expr))
    )
    return ranges_df.selectExpr(
        "file_path", *start_cols, "if(fault IS NULL, end, start) AS end", "fault"
    )


def _decode(data: bytes, start: int) -> tuple[str, bool]:
    """Return a range's text up to the first record with invalid UTF-8, and whether the entire range was valid."""
    try:
        return data.decode(), True
    except UnicodeDecodeError as error:
        boundary = (
            _summarise_chunk(data[: error.start], start, _MAY_OPEN_QUOTE).cut or start
        )
        return data[: boundary - start].decode(), False


def _with_text(manifest: Manifest, ranges_df: DataFrame) -> DataFrame:
    """Add each range's decoded ``text``. Any ``fault`` refers to an error immediately after that text."""
    decoded_df = byte_ranges.read_ranges(
        manifest, ranges_df, "read", "text string, utf8 boolean", _decode, "start"
    )
    return decoded_df.withColumns(
        {
            # Prepend a line feed so that a byte-order mark at the start of a later record is not skipped.
            "text": expr(r"if(start > 0, '\n', '') || read.text"),
            "line": expr("line - int(start > 0)"),
            "fault": expr("if(read.utf8, fault, 'not_utf8')"),
        }
    ).drop("read")


def _split_records(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its complete ``records`` and their cell and line counts.

    The text must start on a record boundary, at line number ``line``.
    """
    with_preamble_df = texts_df.withColumn("skipped", csv_text.preamble("text"))
    bodies_df = with_preamble_df.withColumns(
        {
            "text": expr("substring(text, length(skipped) + 1)"),
            "line": col("line") + csv_text.line_feeds("skipped"),
        }
    )
    is_truncated = "aggregate(records, 0, (size, record) -> size + octet_length(record)) < octet_length(text)"
    derived_cols = {
        "widths": transform("records", csv_text.width),
        "heights": transform("records", csv_text.line_feeds),
        "leading_cells": when(
            col("may_hold_header"), csv_text.parse_cells(get("records", 0))
        ),
        "fault": expr(f"if({is_truncated}, 'open_quote', fault)"),
    }
    return (
        bodies_df.withColumn("records", csv_text.records("text"))
        .withColumns(derived_cols)
        .drop("text", "skipped")
    )


def _with_validation_status(chunks_df: DataFrame) -> DataFrame:
    """Add file-level validation columns as if each chunk were the last, with no earlier errors or short records."""
    first_wide_expr = "nullif(int(array_position(transform(widths, width -> width > n_columns), true)), 0)"
    next_line_expr = "aggregate(slice(heights, 1, n_sound), bigint(line), (total, height) -> total + height)"
    checked_df = chunks_df.selectExpr(
        "*", "array_size(header) AS n_columns"
    ).selectExpr("*", f"{first_wide_expr} AS wide")
    return checked_df.selectExpr(
        "*", "coalesce(wide - 1, size(widths)) AS n_sound"
    ).selectExpr(
        "*",
        "if(wide > 0, 'wide_record', coalesce(fault, if(header IS NULL, 'empty', 'ok'))) AS status",
        "greatest(first_row + n_sound, 0) AS n_records",
        "bigint(size(filter(slice(widths, 1, n_sound), width -> width < n_columns))) AS n_short",
        f"if(wide > 0 OR fault IS NOT NULL, {next_line_expr}, NULL) AS fault_line",
    )


def _validate_whole_files(texts_df: DataFrame) -> DataFrame:
    """Validate texts that each contain an entire file."""
    return _with_validation_status(
        _split_records(texts_df).selectExpr(
            "*", "leading_cells AS header", "-1L AS first_row"
        )
    )


def _validate_chunked_files(texts_df: DataFrame) -> DataFrame:
    """Give each range the validation result of its file's first invalid range, or of the last if all are valid."""
    stats_df = materialize(_split_records(texts_df).drop("records"))
    running_window = "OVER (PARTITION BY file_path ORDER BY start)"
    file_window = "OVER (PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    offsets_df = stats_df.selectExpr(
        *_CHUNK_KEY, "leading_cells", "size(widths) AS size"
    ).selectExpr(
        *_CHUNK_KEY,
        f"first(leading_cells, true) {running_window} AS header",
        f"sum(size) {running_window} - size - 1 AS first_row",
    )
    chunk_result_expr = f"struct(header, status, n_records, sum(n_short) {running_window} AS n_short, fault_line) AS own"
    file_result_expr = f"coalesce(first(if(own.fault_line > 0, own, NULL), true) {file_window}, last(own) {file_window}) AS verdict"
    results_df = _with_validation_status(
        stats_df.join(offsets_df, _CHUNK_KEY)
    ).selectExpr(*_CHUNK_KEY, "end", "first_row", chunk_result_expr)
    return results_df.selectExpr("*", file_result_expr).select(
        *_CHUNK_KEY, "end", "first_row", "verdict.*"
    )
