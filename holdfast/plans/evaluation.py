"""Jobs that evaluate language model checkpoints across tasks to measure learning and forgetting per stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from holdfast.operators.mixing import prepare_dataset, union_by_name
from holdfast.operators.next_tokens import (
    LanguageModels,
    predict_labels,
    compute_text_metrics,
)
from holdfast.operators.scoring import with_retention
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.storage import materialize, scratch_scope
from holdfast.tasks import Task

Datasets = Sequence[tuple[Task, DataFrame]]
"""A sequence of ``(task, examples)`` pairs."""


def validation_losses(
    datasets: Datasets,
    checkpoints: LanguageModels,
    families: DataFrame,
    output: str,
    split: str = "val",
) -> Tables:
    """Write each run's per-token loss, entropy and accuracy on each dataset to ``evaluation``.

    Examples in ``split`` are rendered in the training text format. ``loss_ratio`` is the total loss relative to
    the parent run's, so it remains comparable when their tokenizers differ.
    """
    texts_df = union_by_name(
        _select_split(task, examples, split).select(
            "dataset", "example_id", task.training_text().alias("text")
        )
        for task, examples in datasets
    )
    metrics_df = (
        compute_text_metrics(texts_df, checkpoints).groupBy("run", "dataset")
    ).agg(
        count("*").alias("n_texts"),
        expr("bigint(sum(n_tokens)) AS n_tokens"),
        expr("sum(loss) / sum(n_tokens) AS eval_loss"),
        expr("sum(entropy) / sum(n_tokens) AS eval_entropy"),
        expr("sum(n_right) / sum(n_tokens) AS eval_mean_token_accuracy"),
        F.sum("loss").alias("total_loss"),
    )
    with scratch_scope(families.sparkSession), Output(
        families.sparkSession, output
    ).publish(split=split) as folder:
        comparison_df = with_retention(
            materialize(metrics_df), families, ["dataset"], "total_loss"
        )
        return write_tables(
            folder,
            evaluation=comparison_df.drop("total_loss").withColumnRenamed(
                "retention", "loss_ratio"
            ),
        )


def transfer_matrix(
    datasets: Datasets, checkpoints: LanguageModels, families: DataFrame, output: str
) -> Tables:
    """Write the ``scores`` of each run on each test set, using the most likely label as the prediction.

    A ``retention`` above 1 means the run improved on the task; a value below 1 indicates forgetting.
    """
    prompts_df = union_by_name(
        _select_split(task, examples, "test").select(
            "dataset",
            "example_id",
            task.prompt().alias("prompt"),
            lit(task.classes).alias("labels"),
            task.target().alias("target"),
        )
        for task, examples in datasets
    )
    counts_df = (predict_labels(prompts_df, checkpoints).groupBy("run", "dataset")).agg(
        count("*").alias("n_gold"),
        expr("count_if(lower(answer) = lower(target)) AS n_correct"),
    )
    with scratch_scope(families.sparkSession), Output(
        families.sparkSession, output
    ).publish() as folder:
        scores_df = materialize(
            counts_df.withColumn("accuracy", try_divide("n_correct", "n_gold"))
        )
        return write_tables(
            folder, scores=with_retention(scores_df, families, ["dataset"])
        )


def _select_split(task: Task, examples: DataFrame, split: str) -> DataFrame:
    return prepare_dataset(examples, task).where(col("split") == split)
