"""Tokenization, padding and sequence length statistics for training texts."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit, percentile_approx

from holdfast.operators.ordering import number_rows

MAX_LENGTH = 256
BATCH_SIZE = 8
CANDIDATE_LENGTHS = (64, 128, 256, 512, 1024)
LENGTH_PERCENTILES = (50, 90, 95, 99)


class Tokenizer(Protocol):
    """Tokenizer interface required by the jobs; see :mod:`holdfast.models.tokenizers`."""

    pad_id: int | Column

    def encode(self, texts: DataFrame, max_length: int | None) -> DataFrame:
        """Replace ``text`` with ``input_ids``, truncated to ``max_length``, and the untruncated length ``n_tokens``."""


def tokenize(
    texts: DataFrame, tokenizer: Tokenizer, max_length: int | None = MAX_LENGTH
) -> DataFrame:
    """Return token ids and an all-ones attention mask per text, without padding, special tokens or packing."""
    return tokenizer.encode(texts, max_length).withColumn(
        "attention_mask", expr("array_repeat(1, size(input_ids))")
    )


def pad_batches(
    texts: DataFrame,
    tokenizer: Tokenizer,
    by: Sequence[str] = ("dataset", "split"),
    key: str = "example_id",
    batch_size: int = BATCH_SIZE,
    max_length: int | None = MAX_LENGTH,
) -> DataFrame:
    """Batch each group in ``key`` order, tokenize, and right-pad to the longest sequence in each batch."""
    batched = number_rows(texts, by, [key]).selectExpr(
        *texts.columns, f"row_no DIV {batch_size} AS batch_no"
    )
    encoded = tokenizer.encode(batched, max_length).withColumn(
        "_pad_id", lit(tokenizer.pad_id).cast("bigint")
    )
    padded_length_sql = (
        f"max(size(input_ids)) OVER (PARTITION BY {', '.join(['batch_no', *by])})"
    )
    return encoded.selectExpr(
        "*", f"{padded_length_sql} - size(input_ids) AS n_pads"
    ).selectExpr(
        *[name for name in batched.columns if name != "text"],
        "concat(input_ids, array_repeat(_pad_id, n_pads)) AS input_ids",
        "concat(array_repeat(1, size(input_ids)), array_repeat(0, n_pads)) AS attention_mask",
    )


def audit_truncation(
    lengths: DataFrame,
    by: Sequence[str] = ("dataset", "split"),
    candidate_lengths: Sequence[int] = CANDIDATE_LENGTHS,
) -> DataFrame:
    """Count the texts and tokens that each candidate maximum length would truncate, based on ``n_tokens``."""
    histogram = lengths.groupBy(*by, "n_tokens").agg(count("*").alias("n"))
    n_truncated_sql = "sum(if(n_tokens > max_length, n, 0))"
    return (
        histogram.withColumn("max_length", explode(lit(list(candidate_lengths))))
        .groupBy(*by, "max_length")
        .agg(
            expr("sum(n) AS n_texts"),
            expr(f"{n_truncated_sql} AS n_cut"),
            expr(f"{n_truncated_sql} / sum(n) AS cut_share"),
            expr("sum(n * least(n_tokens, max_length)) AS tokens_kept"),
            expr("sum(n * greatest(n_tokens - max_length, 0)) AS tokens_lost"),
        )
    )


def estimate_length_quantiles(
    lengths: DataFrame,
    by: Sequence[str] = ("dataset", "split"),
    percentiles: Sequence[int] = LENGTH_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of ``n_tokens`` using a mergeable sketch with a rank error of 0.01 percent."""
    quantiles = percentile_approx(
        "n_tokens", [pct / 100 for pct in percentiles], 10_000
    )
    sketches = lengths.groupBy(*by).agg(
        count("*").alias("n_texts"), quantiles.alias("n_tokens")
    )
    labelled = sketches.withColumn("pct", lit(list(percentiles)))
    exploded = labelled.selectExpr(*by, "n_texts", "inline(arrays_zip(pct, n_tokens))")
    return exploded.select(*by, "pct", "n_texts", "n_tokens")
