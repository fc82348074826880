"""Schemas and readers for an experiment's tables, stored as ``<data_dir>/<name>.parquet``."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.storage import Folder
from holdfast.tasks import Task, with_templates

# The metrics that a trainer logs while training and at each evaluation.
TRAIN_METRICS = (
    "loss",
    "entropy",
    "mean_token_accuracy",
    "grad_norm",
    "learning_rate",
    "num_tokens",
)
EVAL_METRICS = (
    "eval_loss",
    "eval_entropy",
    "eval_mean_token_accuracy",
    "eval_num_tokens",
    "eval_runtime",
    "eval_samples_per_second",
    "eval_steps_per_second",
)
LOG_FIELDS = {
    "step": "bigint",
    **dict.fromkeys(("epoch", *TRAIN_METRICS, *EVAL_METRICS), "double"),
}
RUN_SETTINGS = (
    "epochs",
    "global_steps",
    "train_batch_size",
    "logging_steps",
    "save_steps",
)

SCHEMAS = {
    "qa_examples": (
        "example_id bigint, split string, question string, context string, final_decision string, topic string"
    ),
    "stress_posts": "example_id bigint, split string, subreddit string, text string, label string",
    "mixed_examples": (
        "row_id bigint, folder string, split string, dataset string, subreddit string, text string, "
        "label string, question string, context string, final_decision string"
    ),
    "dataset_files": "file_path string, csv_text string",
    "predictions": (
        "prediction_id bigint, batch string, run string, example_id bigint, prediction string, written_at timestamp"
    ),
    "generations": (
        "generation_id bigint, run string, example_id bigint, raw_generation string, prompt_chars int, "
        "generated_at timestamp"
    ),
    "trainer_logs": "log_id bigint, run string, "
    + ", ".join(f"{name} {dtype}" for name, dtype in LOG_FIELDS.items()),
    "train_runs": "run string, " + ", ".join(f"{name} bigint" for name in RUN_SETTINGS),
    "trainer_states": "state_id bigint, run string, state_json string",
    "prompt_templates": "task string, template_text string",
    "run_families": "family string, parent_run string",
    "model_tokens": "run string, token string, token_id bigint, weight_a int, weight_b int, weight_c int",
    "subword_tokenizers": "run string, tokenizer_json string",
    "next_token_weights": "run string, scope string, source string, token string, weight int",
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10
_MIN_SPEEDUP = 4


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that jobs can detect missing columns."""
    path = table_path(data_dir, name)
    return spark.read.schema(
        _stored_schema(spark, path, Folder(spark, path).modified_at())
    ).parquet(path)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, distributing them across the available cores.

    Each Parquet row group is read by a single task, so a small table may leave most cores idle. Such a
    table is repartitioned by its key (the first column); larger tables are read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, table_path(data_dir, name)).size()
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    num_row_groups = 1 + size_bytes // _ROW_GROUP_BYTES
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions >= _MIN_SPEEDUP * num_row_groups
        else df
    )


def read_tasks(spark: SparkSession, data_dir: str) -> list[Task]:
    """Return the QA and stress tasks, configured with the experiment's prompt templates."""
    return with_templates(read_table(spark, data_dir, "prompt_templates"))


@lru_cache(maxsize=256)
def _stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Infer a table's schema. Inference runs a Spark job, so the result is cached by path and modification time."""
    return spark.read.parquet(path).schema
