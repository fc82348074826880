"""Jobs that fine-tune the built-in next-token model."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when

from holdfast.models import bigram
from holdfast.models.schedule import Schedule
from holdfast.models.tokenizers import RunTokenizer
from holdfast.models.vocabularies import WEIGHT_COLUMNS, load_vocabularies
from holdfast.operators import routing
from holdfast.operators.logs import get_final_snapshots
from holdfast.operators.mixing import union_by_name
from holdfast.operators.skew import cross_join_sharded, join_skewed
from holdfast.plans.corpus import plan_folders
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.storage import frees_scratch, materialize, write_table
from holdfast.tasks import TASKS, Task

_VALIDATION, _FIRST_TASK = -1, -2


@frees_scratch
def finetune_lineage(
    mixed: DataFrame,
    families: DataFrame,
    vocabulary: DataFrame,
    output: str,
    untuned_run: str,
    tasks: Sequence[Task] = TASKS,
    schedule: Schedule = bigram.TUNING_SCHEDULE,
) -> Tables:
    """Fine-tune one model per training folder, starting each from its parent's saved checkpoint.

    A folder is eligible if its tags are known and its parent is ``untuned_run`` or another eligible folder.
    All runs use the untuned model's ``(token, token_id)`` vocabulary, and texts are not truncated.
    Writes the ``untuned`` model, the ``checkpoints``, their trainer ``log``, and a ``report`` covering every folder.
    The report's ``status`` is ``tuned``, ``unknown_task``, ``no_parent`` or ``no_checkpoint``. It measures
    forgetting as the change in loss on held-out texts from the first task in ``tasks``.
    """
    spark = mixed.sparkSession
    folders = plan_folders(mixed, families, [], tasks).withColumnRenamed(
        "folder", "run"
    )
    stages = _plan_training_stages(folders, untuned_run)
    runs = union_by_name(stages)

    rows = routing.select_trainer_splits(mixed).withColumnRenamed("folder", "run")
    rows = join_skewed(rows, runs, ["run"], "n_rows", ["row_id"], "left_semi")
    encoded = materialize(
        _encode(
            routing.render_mixed(rows, tasks, ["run", "split", "row_id", "task"]),
            vocabulary,
        )
    )
    train_sizes = encoded.where("split = 'train'").groupBy("run").count()
    schedule = schedule.for_rows(train_sizes.agg(F.max("count")).first()[0] or 0)
    part = when(col("split") == "train", schedule.mini_batch("row_id")).otherwise(
        _VALIDATION
    )
    first_task = encoded.where("split = 'validation'").where(
        col("task") == tasks[0].name
    )
    eval_counts = bigram.count_bigrams(
        first_task.selectExpr("'' AS run", f"{_FIRST_TASK} AS part", "input_ids")
    )
    run_eval_counts = cross_join_sharded(
        eval_counts.drop("run"), struct("previous", "token_id"), runs.select("run")
    )
    counts = materialize(
        bigram.count_bigrams(encoded.withColumn("part", part)).unionByName(
            run_eval_counts
        )
    )

    with Output(spark, output).publish(**asdict(schedule)) as folder:
        untuned = write_table(
            bigram.build_base_model(vocabulary, counts), f"{folder}/untuned"
        )
        tuner = bigram.Tuner(untuned, counts.count(), schedule)
        saved_checkpoints = []
        all_steps = []
        for depth, stage in enumerate(stages, 1):
            initial_checkpoints = (
                _copy_parent_checkpoints(saved_checkpoints[-1], stage)
                if saved_checkpoints
                else None
            )
            stage_counts = join_skewed(
                counts, stage, ["run"], "n_rows", ["previous", "token_id"], "left_semi"
            )
            checkpoints, steps = tuner.tune(stage_counts, initial_checkpoints)
            saved_checkpoints.append(
                write_table(checkpoints, f"{folder}/checkpoints/depth={depth}", "run")
            )
            all_steps.append(steps)
        steps = materialize(union_by_name(all_steps))
        log = tuner.trainer_log(steps, _VALIDATION)
        tables = write_tables(
            folder, log=log, report=_build_report(folders, runs, log, steps)
        )
    return {
        "untuned": untuned,
        "checkpoints": union_by_name(saved_checkpoints),
        **tables,
    }


def _plan_training_stages(folders: DataFrame, untuned_run: str) -> list[DataFrame]:
    """Group eligible folders into materialized stages by lineage ``depth``; each depends on the previous stage."""
    eligible = folders.where(
        (col("status") != "unknown_task") & (col("run") != untuned_run)
    ).drop("status")
    stages = [
        materialize(
            eligible.where(col("parent_run") == untuned_run).withColumn("depth", lit(1))
        )
    ]
    while True:
        children = materialize(
            eligible.join(
                stages[-1].selectExpr("run AS parent_run", "depth + 1 AS depth"),
                "parent_run",
            )
        )
        if children.isEmpty():
            return stages
        stages.append(children)


def _copy_parent_checkpoints(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Initialize each child run with a copy of its parent's checkpoint."""
    return (
        parents.withColumnRenamed("run", "parent_run")
        .join(children, "parent_run")
        .select(parents.columns)
    )


def _encode(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    tokens = vocabulary.selectExpr(
        "'' AS run", "token", "token_id", *[f"0 AS {name}" for name in WEIGHT_COLUMNS]
    )
    return RunTokenizer(load_vocabularies(tokens), "").encode(texts, max_length=None)


def _build_report(
    folders: DataFrame, runs: DataFrame, log: DataFrame, steps: DataFrame
) -> DataFrame:
    first_task_steps = steps.where(f"part = {_FIRST_TASK}")
    first_task = first_task_steps.groupBy("run").agg(
        min_by("loss", "step").alias("first_task_loss_before"),
        max_by("loss", "step").alias("first_task_loss"),
        max_by("mean_token_accuracy", "step").alias("first_task_token_accuracy"),
    )
    token_counts = log.groupBy("run").agg(
        expr("bigint(max(num_tokens)) AS tokens_seen")
    )
    final_metrics = get_final_snapshots(log).select(
        "run", "train_step", "loss", "eval_loss", "eval_mean_token_accuracy"
    )
    statuses = folders.join(runs.select("run", "depth"), "run", "left").selectExpr(
        "run", "parent_run", "if(depth IS NULL, status, 'tuned') AS status", "depth"
    )
    return (
        statuses.join(token_counts, "run", "left")
        .join(final_metrics, "run", "left")
        .join(first_task, "run", "left")
    )
