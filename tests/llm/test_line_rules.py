"""Test text quality metrics and boilerplate line removal. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.llm import line_rules
from holdfast.llm.line_rules import METRIC_COLUMNS, FilterThresholds
from holdfast.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import physical_plan, rows

WORD = re.compile("[^ \t-\r]+")


def make_pages_df(spark, records):
    return with_conflicting_columns(
        create_local_df(
            spark, list(records), "doc_id bigint, source string, text string"
        )
    )


def measures_by_hand(text: str | None) -> tuple[int, ...]:
    words, lines = WORD.findall(text := text or ""), list(
        filter(WORD.search, text.split("\n"))
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b a b a",
        prose(1, 200_000),
        "x\n" * 50_000,
    ]
    actual = line_rules.evaluate_documents(
        make_pages_df(
            spark, [(doc_id, f"{doc_id}", text) for doc_id, text in enumerate(texts)]
        )
    )
    expected = [
        (doc_id, *metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        for doc_id, metrics in enumerate(map(measures_by_hand, texts))
    ]
    assert rows(actual, "doc_id", *METRIC_COLUMNS, "base_failed") == expected
    assert actual.where("kept = base_failed").isEmpty()


@pytest.mark.parametrize("broadcast", ["10m", -1])
def test_removes_boilerplate_lines_and_drops_mostly_boilerplate_documents(
    spark, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    notice = prose(99, 58)
    bodies = [
        prose(n, size) for n, size in enumerate([80, 60, 59, 10, 70, 70, 70, 70, 70])
    ]
    variants = [
        f"© 1999 {notice}",
        f" ©\t7  {notice.upper()}\r",
        f"© 2024 {notice}",
        f"© 0 {notice}",
    ]
    records = [
        (doc_id, None, f"{bodies[doc_id]}\n\n{line}")
        for doc_id, line in enumerate(variants)
    ]
    records += [
        (doc_id, "other", f"menu\n{bodies[doc_id]}\n{variants[0]}\nmenu\nmenu")
        for doc_id in (4, 5, 6)
    ]
    docs = make_pages_df(
        spark,
        [
            *records,
            (7, None, bodies[7]),
            (7, None, ""),
            (None, "other", "menu"),
            records[4],
            (8, None, None),
        ],
    )

    results = rows(
        line_rules.evaluate_documents(docs),
        "doc_id",
        "kept",
        "depleted",
        "n_removed_words",
        "removed_lines",
    )
    assert results[:4] == [
        (doc_id, doc_id < 2, doc_id >= 2, 60, [2]) for doc_id in range(4)
    ]
    assert results[4:] == [(doc_id, doc_id < 8, False, 0, []) for doc_id in range(4, 9)]
    cleaned = line_rules.clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    expected = [
        (0, f"{bodies[0]}\n"),
        (1, f"{bodies[1]}\n"),
        *[(doc_id, text) for doc_id, _, text in records[4:]],
        (7, bodies[7]),
    ]
    assert rows(cleaned, "doc_id", "text", "kept") == [
        (*row, "extra") for row in expected
    ]


def test_boilerplate_on_large_host_requires_min_document_fraction(spark):
    records = [
        (
            n,
            "large",
            f"{'rare' if n < 10 else 'common' if n < 21 else ''}\n{prose(n, 9)}",
        )
        for n in range(1000)
    ]
    docs = make_pages_df(spark, records).withColumnRenamed("source", "site.name")
    result = line_rules.evaluate_documents(
        docs, "site.name", FilterThresholds(min_words=5)
    )
    assert rows(result.where("n_removed_words > 0"), "doc_id", "kept") == [
        (n, True) for n in range(10, 21)
    ]


def test_plans_avoid_python_udfs_and_text_shuffles(spark, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    docs = spark.range(9).select(
        col("id").alias("doc_id"), lit("a").alias("source"), expr("string(id) AS text")
    )
    line_rules.evaluate_documents(docs)
    assert plans and not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
    assert not any("Exchange" in plan and "text#" in plan for plan in plans)
