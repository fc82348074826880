"""Input normalization shared by the corpus-wide operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lead,
    length,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from holdfast.errors import require_columns
from holdfast.operators.ordering import max_before
from holdfast.sources.storage import materialize

_BLOCK_SHIFT = 6


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` value for each key.

    Checks for duplicate keys first, to avoid shuffling the full table when the keys are already unique.
    """
    non_null = require_columns(df, [key, content_col], "the table").where(
        col(key).isNotNull()
    )
    if non_null.groupBy(key).count().where("count > 1").isEmpty():
        return non_null
    row = struct("*")
    deduped = non_null.groupBy(key).agg(
        max_by(row, struct(content_col, xxhash64(to_json(row)))).alias("row")
    )
    return deduped.select("row.*")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings, and apply :func:`deduplicate_by_key`."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    return deduplicate_by_key(
        docs.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_texts` and add ``next``, the text of the next id, wrapping from last to first.

    Texts are shuffled once, in blocks of adjacent ids. Each block also receives the first text of the next block.
    """
    rows = deduplicate_texts(docs).withColumn(
        "block", shiftright("doc_id", _BLOCK_SHIFT)
    )
    blocks = materialize(rows.select("block").distinct())
    last_block = blocks.agg(F.max("block")).first()[0]
    previous_blocks = max_before(blocks, [], ["block"], col("block"), "previous")
    first_texts = (
        rows.groupBy("block")
        .agg(min_by("text", "doc_id").alias("text"))
        .join(previous_blocks, "block")
    )
    boundary_rows = first_texts.select(
        coalesce("previous", lit(last_block)).alias("block"), "text"
    )
    window = Window.partitionBy("block").orderBy(asc_nulls_last("doc_id"))
    combined = rows.unionByName(boundary_rows, allowMissingColumns=True).withColumn(
        "next", lead("text").over(window)
    )
    return combined.where("doc_id IS NOT NULL").drop("block")


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z in ``text``, using ``lower`` as a fast path for pure ASCII strings."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
