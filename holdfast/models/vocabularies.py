"""Word-level vocabularies from a ``(run, token, token_id, weight_a, weight_b, weight_c)`` table.

Vocabulary size is checked up front. Small vocabularies are broadcast and applied without a shuffle;
larger ones fall back to a join, with the same results.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    struct,
)

from holdfast.functions.text import WHITE_SPACE_CLASS, null_to_empty
from holdfast.functions.words import counts_to_offsets, vocabulary_indices, split_words
from holdfast.models.versions import row_hash, version_from_hash_sum
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize

# Token ids reserved in every vocabulary.
UNKNOWN_ID, END_OF_TEXT_ID = 0, 1
WEIGHT_COLUMNS = ("weight_a", "weight_b", "weight_c")

# Broadcast threshold in entries (distinct tokens times runs): about 30 MB.
MAX_BROADCAST_ENTRIES = 1_000_000


class Tokenizers(Protocol):
    """Tokenizers for multiple runs."""

    runs: list[str]

    def encode(self, texts: DataFrame, run: str, max_length: int | None) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``input_ids``, choosing each row's tokenizer by column ``run``."""

    def pad_id(self, run: Column) -> int | Column:
        """Return the padding token id for a row's ``run``. Defaults to the reserved end-of-text id."""
        return END_OF_TEXT_ID

    def unknown_id(self, run: Column) -> int | Column:
        """Return the out-of-vocabulary id for a row's ``run``, or null if it has none. Defaults to the reserved id."""
        return UNKNOWN_ID


class Vocabularies(Tokenizers, Protocol):
    """Word-level vocabularies for multiple runs."""

    versions: dict[str, str]

    def weigh(self, requests: DataFrame) -> DataFrame:
        """Explode ``runs`` into one row per ``run``, with the ``sums`` of that run's token weights over ``prompt``."""


def load_vocabularies(
    tokens: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
) -> Vocabularies:
    """Load the vocabularies in ``tokens``, broadcasting them if they are small enough."""
    tokens = tokens.select("run", "token", "token_id", *WEIGHT_COLUMNS)
    table = (
        tokens.withColumn("hash", row_hash()).limit(max_broadcast_entries + 1).toArrow()
    )
    runs = pc.unique(table["run"]).sort()
    words = pc.unique(table["token"])
    if max(len(table), len(runs) * len(words)) > max_broadcast_entries:
        return JoinedVocabularies(tokens)
    return BroadcastVocabularies(tokens.sparkSession.sparkContext, table, runs, words)


class BroadcastVocabularies(Vocabularies):
    """Vocabularies broadcast as run-by-word matrices. Each text is split and looked up once for all runs."""

    def __init__(self, context, table: pa.Table, runs: pa.Array, words: pa.Array):
        totals = table.group_by("run").aggregate([("hash", "sum")]).to_pylist()
        self.runs = runs.to_pylist()
        self.versions = {
            row["run"]: version_from_hash_sum(row["hash_sum"]) for row in totals
        }
        run_idx = vocabulary_indices(table["run"], runs)
        word_idx = vocabulary_indices(table["token"], words)
        ids = np.full((len(runs) + 1, len(words) + 1), UNKNOWN_ID, np.int64)
        ids[run_idx, word_idx] = table["token_id"]
        weights = np.zeros((len(runs), len(WEIGHT_COLUMNS), len(words) + 1), np.int32)
        for letter_idx, name in enumerate(WEIGHT_COLUMNS):
            weights[run_idx, letter_idx, word_idx] = table[name]
        self._shared = context.broadcast(
            (runs, words, ids, weights.reshape(-1, len(words) + 1))
        )

    def encode(self, texts: DataFrame, run: str, max_length: int | None) -> DataFrame:
        vocabularies_bc = self._shared

        @arrow_udf("n_tokens bigint, input_ids array<bigint>")
        def encode_words(batch: pa.Array, batch_runs: pa.Array) -> pa.Array:
            runs, vocabulary, ids, _ = vocabularies_bc.value
            words, counts = split_words(batch)
            lengths = counts if max_length is None else np.minimum(counts, max_length)
            offsets = counts_to_offsets(lengths)
            positions = np.arange(offsets[-1]) + np.repeat(
                counts_to_offsets(counts)[:-1] - offsets[:-1], lengths
            )
            values = ids[
                np.repeat(vocabulary_indices(batch_runs, runs), lengths),
                vocabulary_indices(words, vocabulary)[positions],
            ]
            input_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            return pa.StructArray.from_arrays(
                [counts, input_ids], ["n_tokens", "input_ids"]
            )

        encoded = texts.withColumn("_encoded", encode_words("text", run))
        return encoded.select("*", "_encoded.*").drop("text", "_encoded")

    def weigh(self, requests: DataFrame) -> DataFrame:
        vocabularies_bc = self._shared
        width = len(WEIGHT_COLUMNS)

        @arrow_udf("array<bigint>")
        def sum_weights(prompts: pa.Array) -> pa.Array:
            _, vocabulary, _, weights = vocabularies_bc.value
            words, counts = split_words(prompts)
            word_idx = vocabulary_indices(words, vocabulary).astype(np.intp)
            non_empty = counts > 0
            starts = counts_to_offsets(counts)[:-1][non_empty]
            sums = np.zeros((len(prompts), len(weights)), np.int64)
            for column, word_weights in enumerate(weights):
                sums[non_empty, column] = np.add.reduceat(
                    word_weights[word_idx], starts, dtype=np.int64
                )
            return pa.ListArray.from_arrays(
                np.arange(len(prompts) + 1, dtype=np.int32) * len(weights), sums.ravel()
            )

        rows = requests.withColumn("_all", sum_weights("prompt")).withColumn(
            "run", explode("runs")
        )
        start = (
            array_position(lit(self.runs).cast("array<string>"), col("run")) - 1
        ) * width + 1
        return rows.withColumn("sums", F.slice("_all", start.cast("int"), width)).drop(
            "runs", "_all"
        )


class JoinedVocabularies(Vocabularies):
    """Vocabularies kept in a distributed token table. Each distinct text is split into words and joined to it."""

    def __init__(self, tokens: DataFrame):
        totals = sorted(tokens.groupBy("run").agg(F.sum(row_hash())).collect())
        self.versions = {run: version_from_hash_sum(total) for run, total in totals}
        self.runs = list(self.versions)
        self._tokens = tokens

    def encode(self, texts: DataFrame, run: str, max_length: int | None) -> DataFrame:
        keyed = texts.withColumn(
            "_key", struct(col(run).alias("run"), sha2(null_to_empty("text"), 256))
        )
        predicate = (
            "position IS NOT NULL" if max_length is None else f"position < {max_length}"
        )
        ids = f"collect_list(struct(position, coalesce(token_id, {UNKNOWN_ID}) AS id)) FILTER (WHERE {predicate})"
        encoded = (
            self._look_up(keyed, "text")
            .groupBy("_key")
            .agg(
                count("position").alias("n_tokens"),
                expr(f"sort_array({ids}).id AS input_ids"),
            )
        )
        return keyed.drop("text").join(encoded, "_key").drop("_key")

    def weigh(self, requests: DataFrame) -> DataFrame:
        rows = requests.withColumn("run", explode("runs")).drop("runs")
        keyed = rows.withColumn(
            "_key", struct("run", sha2(null_to_empty("prompt"), 256))
        )
        sums = array(
            *[expr(f"coalesce(sum({name}), 0)") for name in WEIGHT_COLUMNS]
        ).alias("sums")
        with_sums = keyed.join(
            self._look_up(keyed, "prompt").groupBy("_key").agg(sums), "_key"
        )
        return with_sums.drop("_key").repartitionByRange("example_id")

    def _look_up(self, keyed: DataFrame, text_column: str) -> DataFrame:
        words = regexp_extract_all(text_column, lit(f"[^{WHITE_SPACE_CLASS}]+"), 0)
        distinct = keyed.select(
            "_key", null_to_empty(text_column).alias(text_column)
        ).distinct()
        exploded = distinct.select(
            "_key", "_key.run", posexplode_outer(words).alias("position", "token")
        )
        # Template words occur in every text, so the join keys are skewed.
        token_counts = materialize(
            exploded.groupBy("run", "token")
            .count()
            .join(self._tokens, ["run", "token"])
        )
        return join_skewed(
            exploded,
            token_counts,
            ["run", "token"],
            "count",
            ["_key", "position"],
            "left",
        )
