"""Scoring by row position, for result files without reliable example ids.

Result rows are identified by their file and ``row_no``; duplicate rows are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from holdfast.functions.answers import normalize_answer, is_correct
from holdfast.functions.numbers import row_count
from holdfast.operators.bitmaps import count_distinct, rank_distinct
from holdfast.operators.ordering import number_rows
from holdfast.sources.storage import materialize
from holdfast.tasks import QA, Task

RESULT_FILE_KEYS = ("batch", "run")


def number_results(predictions: DataFrame, column: str) -> DataFrame:
    """Return each result row's file keys and ``column``, with a ``row_no`` ranked by ``prediction_id``."""
    return rank_distinct(predictions, RESULT_FILE_KEYS, "prediction_id").select(
        *RESULT_FILE_KEYS, "row_no", column
    )


def number_gold(gold: DataFrame) -> DataFrame:
    return materialize(number_rows(gold, [], ["example_id"]))


def score_by_position(
    results: DataFrame, gold: DataFrame, task: Task = QA, files: DataFrame | None = None
) -> DataFrame:
    """Compute each file's accuracy by joining it to gold on ``row_no``; null if the row counts differ.

    ``files`` may list the ``(batch, run)`` of all files, so that empty files are reported too.
    """
    joined = results.select(*RESULT_FILE_KEYS, "row_no", "prediction").join(
        gold.select("row_no", "label"), "row_no", "left"
    )
    graded = joined.withColumn(
        "correct", is_correct(normalize_answer("prediction", task), "label")
    )
    counts = count_distinct(
        graded, RESULT_FILE_KEYS, "row_no", n_rows="true", n_matches="correct"
    )
    if files is not None:
        counts = counts.join(files, list(RESULT_FILE_KEYS), "full").fillna(0)
    return (
        counts.withColumn("n_gold", row_count(gold))
        .selectExpr(
            *RESULT_FILE_KEYS,
            "n_rows",
            "n_gold",
            "if(n_rows = n_gold, n_matches, NULL) AS n_correct",
        )
        .withColumn("accuracy", try_divide("n_correct", "n_gold"))
    )


def audit_files(results: DataFrame, gold: DataFrame) -> DataFrame:
    """Count each file's missing, extra, duplicate and misaligned examples relative to gold."""
    # A row is aligned if its example has the same position in gold, so one join on the id checks both
    # membership and alignment. Rows with a null id use their position as the join key to avoid skew.
    gold_positions = gold.selectExpr("example_id AS gold_id", "row_no AS gold_row_no")
    joined = results.join(
        gold_positions,
        expr("coalesce(example_id, row_no) = gold_id AND example_id IS NOT NULL"),
        "left",
    )
    conditions = {
        "n_rows": "true",
        "n_in_gold": "gold_id IS NOT NULL",
        "n_in_place": "row_no = gold_row_no",
    }
    row_counts = count_distinct(joined, RESULT_FILE_KEYS, "row_no", **conditions)
    example_counts = count_distinct(
        joined, RESULT_FILE_KEYS, "gold_row_no", n_examples="true"
    )
    counts = row_counts.join(example_counts, list(RESULT_FILE_KEYS)).withColumn(
        "n_gold", row_count(gold)
    )
    return counts.selectExpr(
        *RESULT_FILE_KEYS,
        "n_rows",
        "n_gold - n_examples AS n_missing",
        "n_rows - n_in_gold AS n_extra",
        "n_in_gold - n_examples AS n_repeated",
        "n_rows - n_in_place AS n_misplaced",
        "n_gold = n_examples AND n_rows = n_in_place AS aligned",
    )
