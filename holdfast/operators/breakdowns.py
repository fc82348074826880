"""Per-run error breakdowns by answer form, class and context length.

The categories are few and fixed, so each breakdown is a single aggregation with one counter per category.
Unanswered examples are counted by subtracting from the gold totals, and are never materialized as rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    pmod,
    try_divide,
    when,
)

from holdfast.functions.numbers import row_count
from holdfast.functions.text import normalize_text, null_to_empty
from holdfast.operators.ordering import number_rows
from holdfast.operators.scoring import held_out, with_retention
from holdfast.sources.storage import materialize
from holdfast.tasks import QA, STRESS, Task


def answer_forms(
    graded: DataFrame, gold: DataFrame, task: Task = QA, other_task: Task = STRESS
) -> DataFrame:
    """Count each run's answers by form: letter, word, ``other_task`` label, blank, other or missing."""
    letters = [letter.lower() for letter in task.letters]
    other_labels = sorted(
        {
            alias.lower()
            for name, aliases in other_task.aliases.items()
            for alias in (name, *aliases)
        }
    )
    values_by_form = {
        "letter": letters,
        "word": task.answers,
        "other_task": other_labels,
        "blank": [""],
    }
    forms = [*values_by_form, "other"]

    normalized = col("written")
    matches = [
        when(normalized.isin(values), index)
        for index, values in enumerate(values_by_form.values())
    ]
    form = coalesce(*matches, lit(forms.index("other")))
    classified = graded.withColumn(
        "written", normalize_text(null_to_empty("prediction"))
    ).withColumn("form", form)
    counts = classified.groupBy("run").agg(
        _count_by_index("form", len(forms), "in_gold").alias("n_examples"),
        _count_by_index("form", len(forms), "correct").alias("n_correct"),
        count_if("in_gold").alias("n_answered"),
    )
    with_missing = counts.withColumns(
        {"n_gold": row_count(gold), "form": lit([*forms, "missing"])}
    ).selectExpr(
        "run",
        "n_gold",
        "form",
        "array_append(n_examples, n_gold - n_answered) AS n_examples",
        "array_append(n_correct, 0L) AS n_correct",
    )
    rows = with_missing.selectExpr(
        "run", "n_gold", "inline(arrays_zip(form, n_examples, n_correct))"
    )
    return rows.where("n_examples > 0").selectExpr(
        "run",
        "form",
        "n_examples",
        "n_correct",
        "try_divide(n_examples, n_gold) AS share",
    )


def confusion_matrix(graded: DataFrame, gold: DataFrame, task: Task = QA) -> DataFrame:
    """Build each run's confusion matrix, with ``other`` and ``unanswered`` for values outside the task's classes."""
    labels = [*task.answers, "other"]
    answers = [*task.answers, "other", "unanswered"]
    cells = _count_answers_by_label(graded, gold, task).select(
        "run",
        "n_gold",
        get(lit(labels), "label_no").alias("gold_label"),
        expr(
            "posexplode(array_append(n_by_answer, n_gold - n_answered)) AS (answer_no, n_examples)"
        ),
    )
    return cells.where("n_examples > 0").select(
        "run",
        "gold_label",
        get(lit(answers), "answer_no").alias("predicted"),
        "n_examples",
        try_divide("n_examples", "n_gold").alias("share"),
    )


def class_retention(
    graded: DataFrame, gold: DataFrame, families: DataFrame, task: Task = QA
) -> DataFrame:
    """Compute precision, recall and F1 per run and class, plus the fraction of the parent run's recall retained."""
    n_classes = len(task.answers)
    counts = (
        graded.withColumn("answer_no", _index_in(task.answers, "answer"))
        .groupBy("run")
        .agg(
            _count_by_index("answer_no", n_classes, "in_gold").alias("n_predicted"),
            _count_by_index("answer_no", n_classes, "correct").alias("n_correct"),
        )
        .withColumns(
            {
                "label": lit(task.answers),
                "n_gold": F.slice(_label_totals(gold, task), 1, n_classes),
            }
        )
    )
    scores = counts.selectExpr(
        "run", "inline(arrays_zip(label, n_gold, n_predicted, n_correct))"
    ).selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS class_precision",
        "try_divide(n_correct, n_gold) AS class_recall",
        "try_divide(2 * n_correct, n_gold + n_predicted) AS f1",
    )
    return with_retention(materialize(scores), families, ["label"], "n_correct")


def add_length_deciles(
    examples: DataFrame, text_column: str = "context", task: Task = QA
) -> DataFrame:
    """Return the gold set with ``n_chars`` of ``text_column`` and its exact ``decile``, breaking ties by example id."""
    gold = held_out(examples).selectExpr(
        "example_id",
        f"`{task.label_column}` AS label",
        f"bigint(coalesce(length(`{text_column}`), 0)) AS n_chars",
    )
    gold = materialize(gold)
    ranked = number_rows(gold, [], ["n_chars", "example_id"]).withColumn(
        "n_gold", row_count(gold)
    )
    return materialize(
        ranked.selectExpr(*gold.columns, "int(10 * row_no DIV n_gold + 1) AS decile")
    )


def compute_retention_by_length(
    graded: DataFrame, gold: DataFrame, families: DataFrame
) -> DataFrame:
    """Compute accuracy and retention per run and decile, for answers graded against :func:`add_length_deciles`."""
    deciles = gold.groupBy("decile").agg(
        F.max("n_chars").alias("max_chars"), count("*").alias("n_gold")
    )
    counts = graded.groupBy("run").agg(
        _count_by_index("decile", 11, "correct").alias("counts")
    )
    scores = counts.selectExpr("run", "posexplode(counts) AS (decile, n_correct)").join(
        broadcast(deciles), "decile"
    )
    scores = scores.selectExpr(
        "run",
        "decile",
        "max_chars",
        "n_gold",
        "n_correct",
        "n_correct / n_gold AS accuracy",
    )
    return with_retention(materialize(scores), families, ["decile"])


def _count_answers_by_label(
    graded: DataFrame, gold: DataFrame, task: Task
) -> DataFrame:
    """Count non-empty answers by class, per run and gold label. The last index is for values that match no class."""
    size = len(task.answers) + 1
    cell = _index_in(task.answers, lower("label")) * size + _index_in(
        task.answers, "answer"
    )
    counts = (
        graded.withColumn("cell", cell)
        .groupBy("run")
        .agg(_count_by_index("cell", size**2, "in_gold AND answer <> ''"))
    )
    rows = counts.toDF("run", "cells").withColumn("totals", _label_totals(gold, task))
    return (
        rows.selectExpr("run", "cells", "posexplode(totals) AS (label_no, n_gold)")
        .selectExpr(
            "run",
            "label_no",
            "n_gold",
            f"slice(cells, label_no * {size} + 1, {size}) AS n_by_answer",
        )
        .selectExpr(
            "*", "aggregate(n_by_answer, 0L, (total, n) -> total + n) AS n_answered"
        )
    )


def _label_totals(gold: DataFrame, task: Task) -> Column:
    """Return an array of gold example counts per class, followed by the count of those that match no class."""
    indexed = gold.select(_index_in(task.answers, lower("label")).alias("label_no"))
    return indexed.agg(_count_by_index("label_no", len(task.answers) + 1)).scalar()


def _index_in(values: Sequence[str], text: Column | str) -> Column:
    """Return the index of ``text`` in ``values``, or ``len(values)`` if it is null or not found."""
    position = array_position(lit(list(values)), null_to_empty(text))
    return pmod(position - 1, len(values) + 1)


def _count_by_index(index_column: str, size: int, condition: str = "true") -> Column:
    """Aggregate to an array that counts, for each index below ``size``, the rows that meet ``condition``."""
    return expr(
        "array("
        + ", ".join(
            f"count_if({index_column} = {i} AND {condition})" for i in range(size)
        )
        + ")"
    )
