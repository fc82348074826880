"""Format conversations as token ids with a loss mask, applying the chat template at the token level.

Roles and texts are encoded separately, so no token spans a segment boundary, and the template's markers are
inserted as reserved ids that no text can produce. Prefix sums of the segment lengths give the marker positions
and the loss mask. Special tokens inside a text are still escaped, so that the formatted conversation stays
unambiguous if it is decoded to a string and tokenized again.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    expr,
    format_string,
    length,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    zip_with,
)

from holdfast.errors import require_columns
from holdfast.llm.arrays import (
    apply_sliced,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from holdfast.llm.bpe import BytePairCodec
from holdfast.operators.ordering import number_sorted_rows, sum_before
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize

MAX_TURNS_PER_PART = 1024
MAX_BYTES_PER_PART = 8 << 20
_SLICE_BYTES = 2 << 20
# Segment indices within a turn.
_OPEN, _ROLE, _BODY, _TEXT, _CLOSE = range(5)
_SEGMENTS = 5


@dataclass(frozen=True)
class ChatTemplate:
    """Layout of a turn: first marker, role, second marker, text, third marker.

    The markers use the first three ids after the vocabulary. The loss mask covers the texts of ``learned_roles``.
    With ``learn_end_of_turn`` it also covers their end-of-turn markers, which teaches a model to stop.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end_of_turn: bool = False


class ChatFormatter:
    """Encodes rows of ``conv_id, turn, role, text`` as token ids and decodes them back into turns."""

    def __init__(self, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()):
        special_tokens = [*template.markers, *codec.added_tokens]
        if any(len(token) < 2 or "\\" in token for token in special_tokens):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self._codec, self._template = codec, template
        self._needs_escape = "|".join(
            [
                r"\\",
                *(f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in special_tokens),
            ]
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one after the first character of each control string."""
        return regexp_replace(text, self._needs_escape, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(
        self,
        turns: DataFrame,
        max_turns: int = MAX_TURNS_PER_PART,
        max_bytes: int = MAX_BYTES_PER_PART,
    ) -> DataFrame:
        """Return ``conv_id, part, n_parts, ids, loss_mask`` for each conversation, or each part of a long one.

        Each part is formatted in a single task. It has at most ``max_turns`` turns and, excluding its first turn,
        at most ``max_bytes`` of roles and texts. A turn is never split, regardless of its length.

        Turns are ordered by ``turn`` (nulls last), then role, then text. A null role or text is treated as empty.
        Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Extra columns are
        ignored, and empty input produces empty output.
        """
        parts = _split_conversations(
            require_columns(turns, ["conv_id", "turn", "role", "text"], "the turns"),
            max_turns,
            max_bytes,
        )
        roles, texts = (
            transform(f"turns.{field}", self.escape) for field in ("role", "text")
        )
        learned = transform(
            "turns.role", lambda role: role.isin(*self._template.learned_roles)
        )
        return_type = "struct<ids array<int>, loss_mask array<boolean>>"
        encode = partial(_encode_turns, self._codec, self._template)
        tokens = apply_sliced(encode, return_type, _SLICE_BYTES, roles, texts, learned)
        return parts.withColumn("tokens", tokens).select(
            "key.conv_id", "part", "n_parts", "tokens.*"
        )

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode ids and loss mask into ``turns``, the ``loss_text`` the mask selects, and the ``formatted`` text."""
        return_type = "struct<roles array<string>, texts array<string>, loss_text string, formatted string>"
        decode = partial(_decode_turns, self._codec, self._template)
        decoded = formatted.withColumn(
            "read", apply_sliced(decode, return_type, _SLICE_BYTES, "ids", "loss_mask")
        )

        def unescape_turn(role: Column, text: Column) -> Column:
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = zip_with("read.roles", "read.texts", unescape_turn).alias("turns")
        loss_text = self.unescape(col("read.loss_text")).alias("loss_text")
        return decoded.select(
            "conv_id", "part", "n_parts", turns, loss_text, "read.formatted"
        )


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each decoded conversation, for comparison with its source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each turn. Partial digests cannot be
    merged, so the parts of a long conversation are hashed incrementally in order, never all in memory at once.
    """
    lines = array_join(
        transform(
            "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    rows = parts.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        lines.alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        col("loss_text").alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "part",
        "n_parts",
    )
    hash_cols = ("turns_sha256", "loss_sha256")
    sum_cols = ("n_turns", "loss_chars", "formatted_chars")
    single_part = (
        rows.where("n_parts = 1")
        .withColumns({name: sha2(name, 256) for name in hash_cols})
        .drop("part", "n_parts")
    )

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for conv_id, conv_parts in groupby(
            part_rows, lambda part: part["conv_id"][0].as_py()
        ):
            digests, totals = {
                name: hashlib.sha256() for name in hash_cols
            }, dict.fromkeys(sum_cols, 0)
            for part in conv_parts:
                for name in hash_cols:
                    digests[name].update(part[name][0].as_buffer())
                for name in sum_cols:
                    totals[name] += part[name][0].as_py()
            result = {
                "conv_id": conv_id,
                **totals,
                **{name: digest.hexdigest() for name, digest in digests.items()},
            }
            yield pa.RecordBatch.from_pylist([result], part.schema)

    multi_part = (
        rows.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.select(*single_part.columns).mapInArrow(
            hash_parts, single_part.schema
        )
    )


def _split_conversations(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Collect each conversation's sorted ``turns``, splitting oversized ones into parts with a distributed sort.

    A part has ``max_turns`` slots. A turn uses slots in proportion to its share of ``max_bytes``, clamped to
    between 1 and ``max_turns``, and is assigned to the part that contains its last slot, so no part is empty.
    """
    sort_cols = ["last", "turn", "role", "text"]
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.selectExpr(
        "struct(conv_id) AS key",
        "turn IS NULL AS last",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    raw_slots = f"ceil(bigint(octet_length(role) + octet_length(text)) * {max_turns} / {max_bytes})"
    slots = expr(f"least(greatest({raw_slots}, 1), {max_turns})")
    sorted_turns = array_sort(collect_list(struct(*sort_cols))).alias("turns")

    def collect_single_part(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("key")
            .agg(sorted_turns)
            .selectExpr("key", "0L AS part", "1L AS n_parts", "turns")
        )

    sizes = rows.groupBy("key").agg(
        count("*").alias("n_turns"), F.sum(slots).alias("n_slots")
    )
    oversized = materialize(sizes.where(col("n_slots") > max_turns))
    if oversized.isEmpty():
        return collect_single_part(rows)
    numbered = number_sorted_rows(
        join_skewed(rows, oversized, ["key"], "n_slots", sort_cols),
        ["key"],
        sort_cols,
        "position",
    )
    if oversized.where("n_slots > n_turns").isEmpty():
        with_offsets = numbered.withColumnRenamed("position", "first_slot")
    else:
        with_offsets = sum_before(numbered, ["key"], ["position"], slots, "first_slot")
    part = expr(f"(first_slot + slots - 1) div {max_turns} AS part")
    n_parts = expr(f"(n_slots - 1) div {max_turns} + 1 AS n_parts")
    multi_part = (
        with_offsets.withColumn("slots", slots)
        .groupBy("key", part, n_parts)
        .agg(sorted_turns)
    )
    return collect_single_part(
        join_skewed(rows, oversized, ["key"], "n_slots", sort_cols, "left_anti")
    ).unionByName(multi_part)


def _encode_turns(
    codec: BytePairCodec,
    template: ChatTemplate,
    roles: pa.Array,
    texts: pa.Array,
    learned: pa.Array,
) -> pa.Array:
    encoded = {
        _ROLE: codec.encode_array(roles.flatten()),
        _TEXT: codec.encode_array(texts.flatten()),
    }
    lengths = np.ones((len(roles.flatten()), _SEGMENTS), np.int64)
    for segment, (_, offsets) in encoded.items():
        lengths[:, segment] = np.diff(offsets)
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)

    ids = np.empty(segment_offsets[-1], np.int32)
    ids[starts[:, [_OPEN, _BODY, _CLOSE]]] = codec.size + np.arange(3)
    for segment, (token_ids, _) in encoded.items():
        ids[concat_ranges(starts[:, segment], lengths[:, segment])] = token_ids

    deltas = np.zeros(len(ids) + 1, np.int8)
    loss_starts = starts[learned.flatten().to_numpy(zero_copy_only=False)]
    deltas[loss_starts[:, _TEXT]] += 1
    deltas[loss_starts[:, _CLOSE] + template.learn_end_of_turn] -= 1
    row_offsets = segment_offsets[
        _SEGMENTS * lengths_to_offsets(roles.value_lengths().to_numpy())
    ]
    mask = np.cumsum(deltas[:-1]) > 0
    return struct_array(
        ids=pa.ListArray.from_arrays(row_offsets, ids),
        loss_mask=pa.ListArray.from_arrays(row_offsets, mask),
    )


def _decode_turns(
    codec: BytePairCodec, template: ChatTemplate, id_lists: pa.Array, masks: pa.Array
) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    row_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    mask = masks.flatten().to_numpy(zero_copy_only=False)
    marker_positions = np.flatnonzero(ids >= codec.size)
    # Markers are not in the codec's vocabulary, so each span decodes to just a role, a text or an empty string.
    contents = codec.decode_array(ids, np.append(marker_positions, len(ids)))
    marker_strings = pa.array(template.markers).take(ids[marker_positions] - codec.size)
    rendered = pc.binary_join_element_wise(marker_strings, contents, "")
    marker_offsets = np.searchsorted(marker_positions, row_offsets)
    return struct_array(
        roles=pa.ListArray.from_arrays(marker_offsets // 3, contents[0::3]),
        texts=pa.ListArray.from_arrays(marker_offsets // 3, contents[1::3]),
        loss_text=codec.decode_array(ids[mask], lengths_to_offsets(mask)[row_offsets]),
        formatted=pc.binary_join(
            pa.ListArray.from_arrays(marker_offsets, rendered), ""
        ),
    )
