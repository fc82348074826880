"""Read trainer states from run folders. Long log histories are parsed in segments, so no task loads one in full."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    substring_index,
)

from holdfast.operators.ordering import row_offset
from holdfast.operators.states import SavedStates, parse_states
from holdfast.session import run_concurrently
from holdfast.sources import byte_ranges, json_arrays
from holdfast.sources.manifest import Manifest, list_files, relative_to
from holdfast.sources.storage import Folder, materialize

# A trainer saves this file in a run's folder, or in its ``checkpoint-<step>`` folders.
STATE_FILE = "trainer_state.json"

_FINAL_STATE_ID = 2**63 - 1
_SEGMENT_KEY = ["file_path", "start"]


def read_state_files(spark: SparkSession, root: str) -> SavedStates:
    """Read the trainer states in the run folders under ``root``, each with its ``file_path``.

    A checkpoint's state uses its step as its id. The state directly in the run folder is the final one. Empty
    files count as unreadable. The raw text of an unreadable file is dropped if the file is larger than a chunk.
    """
    folder = Folder(spark, root)
    manifest = list_files(spark, [root], rf"/{re.escape(STATE_FILE)}\z")
    texts_df = json_arrays.read_texts(manifest, byte_ranges.small_files(manifest))
    small_states = SavedStates.from_texts(_as_states(texts_df, folder))
    return (
        small_states.union(_read_in_segments(manifest, folder))
        if byte_ranges.has_large_files(manifest)
        else small_states
    )


def _as_states(texts_df: DataFrame, root: Folder) -> DataFrame:
    step = regexp_extract(relative_to(root), r"/checkpoint-(\d+)/[^/]+\z", 1).try_cast(
        "bigint"
    )
    return texts_df.select(
        coalesce(step, lit(_FINAL_STATE_ID)).alias("state_id"),
        substring_index(relative_to(root), "/", 1).alias("run"),
        "file_path",
        col("text").alias("state_json"),
    )


def _read_in_segments(manifest: Manifest, root: Folder) -> SavedStates:
    """Read large state files by parsing each JSON array segment as a separate state.

    The single history entry in a file's outline identifies which array is the actual log history.
    """
    outlines_df, segments_df = json_arrays.split_at_arrays(manifest)
    wrapped_df = segments_df.selectExpr(
        "* EXCEPT (text)", """'{"log_history":' || text || '}' AS state_json"""
    )
    outlines_df, segments_df = run_concurrently(
        root.spark,
        lambda: materialize(parse_states(_as_states(outlines_df, root))),
        lambda: materialize(parse_states(wrapped_df).drop("unreadable_json")),
    )
    counts_df = segments_df.groupBy("file_path", "array").agg(
        F.sum("n_entries").alias("n_entries")
    )
    malformed_df = segments_df.where(
        "NOT readable OR (n_entries = 0 AND NOT only)"
    ).selectExpr("file_path", "true AS broken")
    states_df = outlines_df.selectExpr(
        "* EXCEPT (history, n_entries)", "bigint(get(history, 0)) AS array"
    )
    states_df = states_df.join(counts_df, ["file_path", "array"], "left").join(
        malformed_df.distinct(), "file_path", "left"
    )
    status_columns = {
        "readable": expr("readable AND broken IS NULL"),
        "unreadable_json": expr("string(NULL)"),
    }
    states_df = materialize(states_df.withColumns(status_columns))

    first_entry = row_offset("n_entries", ["file_path", "array"], ["start"]).alias(
        "first_entry"
    )
    offsets_df = segments_df.select(*_SEGMENT_KEY, "array", first_entry).join(
        states_df.where("readable"), ["file_path", "array"]
    )
    parts_df = segments_df.join(
        materialize(offsets_df.select(*_SEGMENT_KEY, "run", "state_id", "first_entry")),
        _SEGMENT_KEY,
    )
    return SavedStates(
        states_df.drop("array", "broken"), parts_df.select(SavedStates.PART_COLUMNS)
    )
