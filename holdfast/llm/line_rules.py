"""Quality filters: per-document text metrics and removal of boilerplate lines repeated within a host.

Menus, footers and licence notices appear as lines shared by many documents from the same host. Lines are compared
by a hash of their normalized form: lowercase words joined by single spaces, with each run of digits replaced by 0.
Lines above the thresholds are removed from all of the host's documents, and documents left too short are rejected.

Only built-in SQL functions are used. Evaluation reads the texts once and shuffles only hashes.
Each text's metrics are computed in a single task, using about 200 bytes per word.

Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are never removed. Null text has
no words, and null hosts form their own group. Rows with a null ``doc_id`` are dropped, and the rest are
deduplicated by id, keeping the maximum text. Other columns may have any name. Empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from holdfast.errors import require_columns
from holdfast.functions.text import null_to_empty
from holdfast.llm.documents import deduplicate_by_key
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize, materialize_steps

WINDOW_WORDS = 3
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD = r"[^\x20\x09-\x0D]++"
_SYMBOL = "[#*$%&|<>]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the quality filters. A value exactly equal to a threshold passes.

    A document fails the base checks if it has fewer than ``min_words``, or more than ``max_repeat_percent`` of its
    words are in repeated n-grams. A line is removed if it appears in more than ``max_line_documents`` and more than
    ``max_line_percent`` of a host's documents; the first threshold protects small hosts, the second large ones.
    A document is flagged as ``depleted`` if line removal drops more than ``max_removed_percent`` of its words or
    leaves it with fewer than ``min_words``.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 3
    max_line_percent: float = 1
    max_removed_percent: float = 50


DEFAULT_THRESHOLDS = FilterThresholds()


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each document's ``doc_id``, :data:`METRIC_COLUMNS`, filter flags and line removals.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``# * $ % & | < >``, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one. ``n_repeat_words`` counts the words covered by
    trigrams that repeat within the text. ``removed_lines`` lists the zero-based numbers of the lines to remove, and
    ``n_removed_words`` counts their words. A document is ``kept`` unless it is ``base_failed`` or ``depleted``.
    """
    require_columns(docs, ["doc_id", "text", host_col], "the documents")
    texts = docs.select("doc_id", "text", xxhash64(struct("*")[host_col]).alias("host"))

    def evaluate() -> DataFrame:
        metrics = deduplicate_by_key(texts).select(
            "doc_id", "host", measure("text").alias("found")
        )
        metrics = materialize(metrics).select("doc_id", "host", "found.*")
        removals = _compute_line_removals(metrics, thresholds).hint("shuffle_hash")
        return _apply_thresholds(metrics.join(removals, "doc_id", "left"), thresholds)

    return materialize_steps(docs.sparkSession, evaluate)


def clean_documents(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_documents`, with all columns and boilerplate lines removed."""
    docs = deduplicate_by_key(docs)
    affected = evaluate_documents(docs, host_col, thresholds).where(
        "NOT kept OR size(removed_lines) > 0"
    )
    changes = affected.select("doc_id", "kept", "removed_lines").hint("shuffle_hash")
    joined = docs.select("doc_id", struct("*").alias("doc")).join(
        changes, "doc_id", "left"
    )

    def remove_boilerplate(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    cleaned_text = when(
        col("kept"), _let(split("doc.text", "\n"), remove_boilerplate)
    ).otherwise(col("doc.text"))
    valid_docs = joined.where("kept IS NOT false")
    return valid_docs.select(
        [
            (cleaned_text if name == "text" else col("doc")[name]).alias(name)
            for name in docs.columns
        ]
    )


def measure(text: Column | str) -> Column:
    """Return a struct of :data:`METRIC_COLUMNS` and ``lines``: each non-blank line's number, hash and word count."""
    text = null_to_empty(text)

    def parse_line(line: Column, line_number: Column) -> Column:
        words = regexp_extract_all(line, lit(_WORD), 0)
        return struct(
            line_number.alias("number"), line.alias("text"), words.alias("words")
        )

    def summarize_line(line: Column) -> Column:
        normalized = regexp_replace(lower(concat_ws(" ", line.words)), "[0-9]++", "0")
        fields = {
            "number": line.number,
            "line": xxhash64(normalized),
            "size": size(line.words),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def compute_metrics(lines: Column, words: Column) -> Column:
        values = [
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL)),
            size(lines) - size(array_distinct(lines.text)),
            _count_repeated_words(words),
        ]
        counts = [
            value.cast("bigint").alias(name)
            for name, value in zip(METRIC_COLUMNS, values)
        ]
        return struct(*counts, transform(lines, summarize_line).alias("lines"))

    non_blank_lines = F.filter(
        transform(split(text, "\n"), parse_line), lambda line: size(line.words) > 0
    )
    return _let(
        non_blank_lines,
        lambda lines: _let(
            flatten(lines.words), lambda words: compute_metrics(lines, words)
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A plain column could be inlined and recomputed per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting n-gram hashes packed with their positions yields a few candidates, which are then verified by their text.
    """
    offsets = range(WINDOW_WORDS)
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in offsets]

    def decode_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(position_mask).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("place"))

    start_words = F.slice(words, 1, greatest(size(words) - offsets[-1], lit(0)))
    packed_keys = transform(
        start_words,
        lambda _, pos: xxhash64(*get_ngram(pos)).bitwiseAND(~position_mask) + pos,
    )
    candidates = transform(
        _items_with_duplicate_keys(
            packed_keys, lambda key: shiftright(key, _POSITION_BITS)
        ),
        decode_ngram,
    )
    positions = _items_with_duplicate_keys(
        candidates, lambda candidate: candidate.text
    ).place
    return size(
        array_distinct(
            flatten(transform(positions, lambda pos: sequence(pos, pos + offsets[-1])))
        )
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_neighbour)

    return _let(sort_array(items), filter_duplicates)


def _compute_line_removals(
    metrics: DataFrame, thresholds: FilterThresholds
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each document that contains a boilerplate line."""
    host_sizes = materialize(metrics.groupBy("host").agg(count("*").alias("host_size")))
    line_groups = metrics.select(
        "host", explode(array_distinct("lines.line")).alias("line")
    ).groupBy("host", "line")
    frequent_lines = line_groups.count().where(
        col("count") > thresholds.max_line_documents
    )
    frequent_lines = join_skewed(
        frequent_lines, host_sizes, ["host"], "host_size", ["line"]
    )
    boilerplate = materialize(
        frequent_lines.where(
            100 * col("count") > thresholds.max_line_percent * col("host_size")
        )
    )
    lines = metrics.select("doc_id", "host", inline("lines"))
    removed_lines = join_skewed(
        lines, boilerplate, ["host", "line"], "count", ["doc_id", "number"], "left_semi"
    )
    return removed_lines.groupBy("doc_id").agg(
        sort_array(collect_list("number")).alias("removed_lines"),
        F.sum("size").alias("n_removed_words"),
    )


def _apply_thresholds(metrics: DataFrame, thresholds: FilterThresholds) -> DataFrame:
    n_words = col("n_words")
    n_removed = zeroifnull("n_removed_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < thresholds.min_words)
        | (100 * n_removed > thresholds.max_removed_percent * n_words)
    )
    return metrics.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        n_removed.alias("n_removed_words"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
