"""Small synthetic corpora for tests."""

import random
import tracemalloc
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.llm.tokenizing import tokenizer_path
from holdfast.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "ends in spaces  ",
    "\n\nIt's THEIR\u00a0café, isn't it?\r\nÉlan.\nİstanbul e\u0301 ΟΔΟΣ 12.5%",
    "x\n\n <|endoftext|> y<|startoftext|><|endoftext|",
    "\x00\x01 nul\x0b\x0c\x1c tab\there \u2003 \u3000wide\u0085 😀😀 漢字かな",
    "a" * 3001,
    "ab " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count row doc data piece size order rank lane start length offset sequence_id spans kept fingerprint "
    "component_id node parent copies result keep grade page host path rule verdict key part content group _salt "
    "block near form root shard phrase first_step lines line found removed_lines next reach"
).split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "bü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id bigint, text string").repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]]
    )


def measure_peak_memory(func: Callable[[], Any]) -> tuple[Any, int]:
    """Call ``func`` and return its result and the peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
