"""Split JSON files that contain one large object into segments that tasks can parse in parallel.

Most of such a file is in arrays among the object's values. Folding the quote state and bracket depth over the file's
chunks finds where those arrays begin and end, and a comma between two of their elements in each chunk. The file is
split at those points into *array slices* of complete elements, and a *skeleton* of everything else. The file is
well-formed if and only if its skeleton and all its slices are, so validation is left to a full JSON parser.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    greatest,
    inline,
    isnull,
    last,
    lead,
    struct,
    when,
)

from holdfast.operators.ordering import row_offset
from holdfast.sources import byte_ranges
from holdfast.sources.manifest import Manifest
from holdfast.sources.storage import materialize

# Parser states a chunk can start in, and a prefix that reaches each state.
_OUTSIDE, _IN_STRING, _AFTER_BACKSLASH = range(3)
_STATE_PREFIXES = (b"", b'"', b'"\\')
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def read_texts(manifest: Manifest, ranges_df: DataFrame) -> DataFrame:
    """Add the decoded ``text`` of each byte range, or null if it is not valid UTF-8."""
    return byte_ranges.read_ranges(manifest, ranges_df, "text", "string", _decode)


def split_at_arrays(manifest: Manifest) -> tuple[DataFrame, DataFrame]:
    """Return the skeletons and array slices of the files that are larger than one chunk.

    A skeleton has a ``file_path`` and a ``text`` in which each array's contents are replaced by its byte offset. The
    text is null if the file ends inside a string or bracket, or has a segment that is too long to parse; such files
    are not read further. A slice has that offset as ``array``, its own ``start``, an ``only`` flag marking an array's
    sole slice, and its elements wrapped in brackets as ``text``. An empty slice is valid only if that flag is set.
    """
    segments_df = materialize(_split_into_segments(manifest))
    array_texts_df = read_texts(
        manifest,
        segments_df.where("array IS NOT NULL").withColumn("start", col("start") + 1),
    )
    slices_df = array_texts_df.selectExpr(
        "file_path", "array", "start", "only", "'[' || text || ']' AS text"
    )

    outer_texts_df = read_texts(manifest, segments_df.where("array IS NULL")).select(
        "file_path", "start", "text"
    )
    placeholders_df = segments_df.where("array = start").selectExpr(
        "file_path", "start", "'[' || start AS text"
    )
    concat_expr = "if(every(text IS NOT NULL), array_join(sort_array(collect_list(struct(start, text))).text, ''), NULL)"
    skeletons_df = (
        outer_texts_df.union(placeholders_df)
        .groupBy("file_path")
        .agg(expr(concat_expr).alias("text"))
    )
    return (
        byte_ranges.large_files(manifest)
        .select("file_path")
        .join(skeletons_df, "file_path", "left"),
        slices_df,
    )


def _split_into_segments(manifest: Manifest) -> DataFrame:
    """Return the byte ranges between split points in potentially valid files, each with its enclosing ``array``."""
    ordered_window = Window.partitionBy("file_path").orderBy("start")
    file_window = Window.partitionBy("file_path")
    chunks_df = byte_ranges.propagate_chunk_states(
        manifest, len(_STATE_PREFIXES), _summarise_chunk, "deeper bigint"
    )
    is_balanced = bool_or(expr(f"at_end AND state = {_OUTSIDE} AND depth = 0")).over(
        file_window
    )
    chunks_df = chunks_df.withColumn(
        "depth", row_offset("deeper", ["file_path"], ["start"])
    ).withColumn("closed", is_balanced)
    return_type = "array<struct<start bigint, sign string>>"
    input_cols = ["start", "state", "depth"]
    split_points_df = byte_ranges.read_ranges(
        manifest,
        chunks_df.where("closed"),
        "cuts",
        return_type,
        _find_split_points,
        *input_cols,
    )

    last_bracket = last(
        when(col("sign").isin("[", "]"), struct("start", "sign")), ignorenulls=True
    ).over(ordered_window)
    segments_df = (split_points_df.select("file_path", inline("cuts"))).select(
        "file_path",
        "start",
        lead("start").over(ordered_window).alias("end"),
        when(last_bracket.sign == "[", last_bracket.start).alias("array"),
        ((col("sign") == "[") & (lead("sign").over(ordered_window) == "]")).alias(
            "only"
        ),
    )
    size = col("end") - col("start")
    max_size = greatest(
        F.max(size).over(file_window),
        F.sum(when(isnull("array"), size)).over(file_window),
    )
    within_size_limit = col("longest") <= byte_ranges.MAX_RANGE_BYTES
    return (
        segments_df.where("end IS NOT NULL")
        .withColumn("longest", max_size)
        .where(within_size_limit)
        .drop("longest")
    )


def _mask_strings(data: bytes, state: int) -> tuple[np.ndarray, int]:
    """Return a chunk's bytes with its strings zeroed out, and the parser state at the end of the chunk."""
    text = (
        (_STATE_PREFIXES[state] + data).replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    )
    codes = np.frombuffer(text, np.uint8)
    in_string = np.logical_xor.accumulate(codes == ord('"'))
    next_state = (
        (_AFTER_BACKSLASH if text.endswith(b"\\") else _IN_STRING)
        if in_string[-1:].any()
        else _OUTSIDE
    )
    return (codes * ~in_string)[len(text) - len(data) :], next_state


def _summarise_chunk(data: bytes, start: int, state: int) -> tuple[int, int]:
    codes, next_state = _mask_strings(data, state)
    return next_state, int(_DEPTH_CHANGE[codes].sum())


def _find_split_points(
    data: bytes, start: int, state: int, depth: int
) -> list[tuple[int, str]]:
    """Return the offset and delimiter of each split point in a chunk. The start and end of the file also count."""
    codes, _ = _mask_strings(data, state)
    depths = depth + np.cumsum(_DEPTH_CHANGE[codes])
    brackets = np.flatnonzero(
        (codes == ord("[")) & (depths == 2) | (codes == ord("]")) & (depths == 1)
    )
    first_comma = np.flatnonzero((codes == ord(",")) & (depths == 2))[:1]
    file_boundaries = [] if start and data else [(start, "")]
    return file_boundaries + [
        (start + index, chr(codes[index]))
        for index in np.append(brackets, first_comma).tolist()
    ]


def _decode(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None
