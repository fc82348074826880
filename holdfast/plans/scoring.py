"""Jobs that score runs and persist their answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from holdfast.errors import require_columns
from holdfast.operators import positions, profiles, scoring
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_tables, require_header
from holdfast.sources.csv_records import select_columns
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.results import read_result_files, result_rows
from holdfast.sources.storage import frees_scratch, materialize, write_table
from holdfast.tasks import QA, Task

_ANSWER_SCHEMA = "run string, example_id bigint, prediction_id bigint, batch string, prediction string, written_at timestamp"


@frees_scratch
def score_generations(
    generations: DataFrame,
    examples: DataFrame,
    families: DataFrame,
    output: str,
    task: Task = QA,
    strict: bool = False,
) -> Tables:
    """Compute each run's accuracy and retention from raw generations and write them to ``scores``.

    This is the main job. ``coverage`` counts each run's missing, extra and duplicate example ids.
    With ``strict``, any such id fails the job and nothing is published.
    """
    gold = scoring.get_gold_set(examples, task)
    require_columns(families, ["family", "parent_run"], "run families")
    answers = scoring.get_latest_answers_with_counts(
        scoring.extract_predictions(generations, task), "generation_id"
    )
    with Output(generations.sparkSession, output).publish() as folder:
        coverage = write_table(
            scoring.coverage(scoring.grade(answers, gold, task), gold),
            f"{folder}/coverage",
        )
        if strict:
            scoring.require_aligned(coverage)
        scores = scoring.with_retention(scoring.with_accuracy(coverage), families)
        return {"scores": write_table(scores, f"{folder}/scores"), "coverage": coverage}


@frees_scratch
def score_result_files(
    results: DataFrame,
    gold: DataFrame,
    families: DataFrame,
    output: str,
    task: Task = QA,
    files: DataFrame | None = None,
    prediction_counts: DataFrame | None = None,
) -> Tables:
    """Score result rows against gold rows, matching them by row number.

    Writes ``scores``, ``refused`` (files with a row count mismatch), the gold ``label_counts`` and
    each file's ``prediction_counts``. Each run is compared with its parent in the same batch.
    See :func:`holdfast.operators.positions.score_by_position` for ``files``. If numbering the results
    is expensive, pass ``prediction_counts`` computed from their source to avoid a second scan.
    """
    spark = results.sparkSession

    def write_scores(folder: str) -> Tables:
        accuracy = materialize(positions.score_by_position(results, gold, task, files))
        rejected = accuracy.where("n_rows <> n_gold").select(
            "batch", "run", "n_rows", "n_gold"
        )
        return write_tables(
            folder,
            scores=scoring.with_retention(accuracy, families, ["batch"]),
            refused=rejected,
        )

    def write_counts(folder: str) -> Tables:
        label_counts = (
            gold.where("label IS NOT NULL")
            .groupBy("label")
            .agg(count("*").alias("n_rows"))
        )
        counts = (
            profiles.prediction_counts(results, "row_no", task)
            if prediction_counts is None
            else prediction_counts
        )
        return write_tables(folder, label_counts=label_counts, prediction_counts=counts)

    with Output(spark, output).publish() as folder:
        scores, counts = run_concurrently(
            spark, lambda: write_scores(folder), lambda: write_counts(folder)
        )
    return scores | counts


@frees_scratch
def score_result_folder(
    spark: SparkSession,
    gold_csv: str,
    root: str,
    families: DataFrame,
    output: str,
    batch: str | None = None,
    task: Task = QA,
) -> Tables:
    """Run :func:`score_result_files` on a gold CSV and the dated folder ``batch`` under ``root`` (default: all)."""
    gold, results = run_concurrently(
        spark,
        lambda: require_header(read_tables(spark, [gold_csv], {}), [task.label_column]),
        lambda: read_result_files(spark, root, batch),
    )
    labels = select_columns(gold, [task.label_column]).toDF("row_no", "label")
    files = results.files.select(*positions.RESULT_FILE_KEYS).distinct()
    return score_result_files(
        result_rows(results), labels, families, output, task, files
    )


class AnswerStore:
    """Stores the latest answer per run and example, upserted from result batches that may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.answers = KeyedTable(
            spark,
            f"{path}/answers",
            _ANSWER_SCHEMA,
            ["run", "example_id"],
            "prediction_id",
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            _ANSWER_SCHEMA,
            ["prediction_id"],
            "prediction_id",
        )

    def merge(
        self, predictions: DataFrame, batches: Sequence[str] | None = None
    ) -> None:
        """Upsert the given batches (default: all). Rows with a null example id go to :attr:`quarantine`."""
        rows = (
            predictions
            if batches is None
            else predictions.where(col("batch").isin(list(batches)))
        )
        run_concurrently(
            self._spark,
            lambda: self.answers.merge(rows.where("example_id IS NOT NULL")),
            lambda: self.quarantine.merge(rows.where("example_id IS NULL")),
        )
