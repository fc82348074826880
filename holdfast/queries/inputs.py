"""Input loaders shared across queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.models.checkpoints import LetterCheckpoints
from holdfast.models.next_token import TableCheckpoints
from holdfast.models.vocabularies import Vocabularies, load_vocabularies
from holdfast.operators import scoring
from holdfast.operators.mixing import prepare_dataset, union_by_name
from holdfast.sources.csv_records import CsvFiles
from holdfast.sources.tables import read_table, read_texts
from holdfast.tasks import QA, STRESS, TASKS, Task

SOURCE_TABLES = {"qa": "qa_examples", "stress": "stress_posts"}
UNTUNED_RUN = "base"
MIXED_FIELDS = (*STRESS.columns, *QA.columns)


def source(
    spark: SparkSession, data_dir: str, task: Task, reader=read_table
) -> DataFrame:
    """Read a task's source table, validate it and tag it with the dataset name."""
    return prepare_dataset(reader(spark, data_dir, SOURCE_TABLES[task.name]), task)


def read_source_examples(
    spark: SparkSession,
    data_dir: str,
    tasks: Sequence[Task] = TASKS,
    reader=read_table,
    **column_builders: Callable[[Task], Column],
) -> DataFrame:
    """Union the tasks' examples, selecting ``dataset``, ``example_id``, ``split`` and one column per builder."""
    return union_by_name(
        source(spark, data_dir, task, reader).select(
            "dataset",
            "example_id",
            "split",
            *[builder(task).alias(name) for name, builder in column_builders.items()],
        )
        for task in tasks
    )


def raw_label(task: Task) -> Column:
    return col(task.label_column)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "qa_examples")


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.get_gold_set(read_table(spark, data_dir, "qa_examples"))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def read_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_families")


def load_graded_answers(
    spark: SparkSession, data_dir: str, gold_set: DataFrame
) -> DataFrame:
    """Load each run's latest answers and grade them against ``gold_set``."""
    return scoring.grade(
        scoring.get_latest_answers(read_predictions(spark, data_dir)), gold_set
    )


def read_vocabularies(spark: SparkSession, data_dir: str) -> Vocabularies:
    return load_vocabularies(read_table(spark, data_dir, "model_tokens"))


def checkpoints(spark: SparkSession, data_dir: str) -> LetterCheckpoints:
    return LetterCheckpoints(read_vocabularies(spark, data_dir))


def load_language_models(spark: SparkSession, data_dir: str) -> TableCheckpoints:
    weights, tokenizers = (
        read_table(spark, data_dir, name)
        for name in ("next_token_weights", "subword_tokenizers")
    )
    return TableCheckpoints(weights, tokenizers)


def read_uploads(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_texts(read_texts(spark, data_dir, "dataset_files"))
