"""Build packed training sequences from raw documents: quality filtering, near-dedup, substring dedup and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve the columns of ``docs``, including extras.
Every stage treats null text as an empty string and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm import packing, queries, repeats, simhash
from holdfast.sources.storage import materialize_steps
from holdfast.sources.tables import read_texts


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely junk or toxic than clean, using a classifier trained on the ``labels`` table.

    Duplicate rows are kept or dropped together. If ``docs`` has fewer than two distinct labels, all rows are kept.
    """
    return queries.fit_quality_from_labels(docs, sf_dir).select(docs, queries.CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every 100-byte passage and recompute ``n_chars``.

    Returns one row per id, even if all of its text was removed.
    """
    deduped_df = repeats.remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into 2,048-token sequences and return one row per piece.

    Each piece includes its ``ids``, so :func:`packing.assemble_sequences` needs only this table to build the sequences.
    """
    return packing.pack(queries.tokenize_into_pieces(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_texts(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)
