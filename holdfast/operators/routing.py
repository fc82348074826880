"""Task routing for mixed tables, where the ``dataset`` column identifies each row's task.

A single projection selects the task-specific expression for each row, which avoids splitting the
table by task and unioning the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from holdfast.errors import UnknownTaskError, require_columns, require_empty
from holdfast.functions.text import null_to_empty, strip
from holdfast.operators.ordering import number_rows
from holdfast.tasks import TASKS, Task, by_task, normalize_task_tag

FOLDER_SPLIT_KEYS = ("folder", "split")


def with_task(mixed: DataFrame) -> DataFrame:
    """Add a ``task`` column containing the normalized task tag."""
    return require_columns(mixed, ["dataset"], "mixed examples").withColumn(
        "task", normalize_task_tag()
    )


def is_registered(tasks: Sequence[Task]) -> Column:
    """Return whether a row's ``task`` is one of ``tasks``; false if it is null."""
    return null_to_empty("task").isin([task.name for task in tasks])


def get_available_tasks(mixed: DataFrame, tasks: Sequence[Task] = TASKS) -> list[Task]:
    """Return the tasks whose columns are all in ``mixed``. A task's columns may be missing only if it has no rows."""
    tagged, available_tasks = with_task(mixed), []
    for task in tasks:
        if set(task.columns) <= set(mixed.columns):
            available_tasks.append(task)
        elif mixed.isStreaming or not tagged.where(col("task") == task.name).isEmpty():
            require_columns(mixed, task.columns, f"rows of task {task.name}")
    return available_tasks


def find_unknown_tasks(mixed: DataFrame, registered_tasks: DataFrame) -> DataFrame:
    """Return tags missing from ``registered_tasks``, with their row count and first row id per folder and split."""
    counts = (
        with_task(mixed)
        .groupBy(*FOLDER_SPLIT_KEYS, null_to_empty("task").alias("task"))
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("first_row_id"))
    )
    return counts.join(registered_tasks, "task", "left_anti").select(counts.columns)


def find_unregistered_tags(
    mixed: DataFrame, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """Run :func:`find_unknown_tasks` against a list of tasks."""
    task_names = mixed.sparkSession.range(1).select(
        explode(lit([task.name for task in tasks])).alias("task")
    )
    return find_unknown_tasks(mixed, task_names)


def require_registered(unknown_tasks: DataFrame) -> None:
    """Raise if :func:`find_unknown_tasks` returned any rows."""
    require_empty(unknown_tasks, UnknownTaskError, "no task is registered for a tag")


def route(mixed: DataFrame, tasks: Sequence[Task] = TASKS) -> DataFrame:
    """Select the first two inputs and the label of each row's task, then number and sort the rows in input order."""
    available_tasks = get_available_tasks(mixed, tasks)

    def get_input(index: int) -> Column:
        return by_task(
            [task for task in available_tasks if len(task.inputs) > index],
            lambda task: _as_string(task.inputs[index]),
        )

    routed = with_task(mixed).select(
        "row_id",
        *FOLDER_SPLIT_KEYS,
        "dataset",
        "task",
        is_registered(tasks).alias("routed"),
        get_input(0).alias("first_input"),
        get_input(1).alias("second_input"),
        by_task(available_tasks, lambda task: _as_string(task.label_column)).alias(
            "raw_label"
        ),
    )
    numbered = number_rows(routed, FOLDER_SPLIT_KEYS, ["row_id"], sort=True)
    return numbered.select(*routed.columns[:3], "row_no", *routed.columns[3:])


def audit_required_values(mixed: DataFrame, tasks: Sequence[Task] = TASKS) -> DataFrame:
    """Count null and blank values in each task's required fields, which a schema check would miss."""
    available_tasks = get_available_tasks(mixed, tasks)
    fields = list(
        dict.fromkeys(field for task in available_tasks for field in task.columns)
    )
    agg_exprs = [
        struct(
            lit(field).alias("field"),
            count_if(isnull(field)).alias("n_null"),
            count_if(strip(field) == "").alias("n_blank"),
        ).alias(field)
        for field in fields
    ]
    counts = (
        with_task(mixed)
        .groupBy(*FOLDER_SPLIT_KEYS, "task")
        .agg(count("*").alias("n_rows"), *agg_exprs)
    )
    field_counts = counts.select(
        "*", inline(by_task(available_tasks, lambda task: array(*task.columns)))
    )
    return field_counts.select(
        *FOLDER_SPLIT_KEYS, "task", "field", "n_rows", "n_null", "n_blank"
    )


def select_trainer_splits(examples: DataFrame) -> DataFrame:
    """Select the ``train`` and ``val`` splits, renaming ``val`` to ``validation`` for the trainer."""
    filtered = examples.where("split IN ('train', 'val')")
    return filtered.withColumn("split", expr("if(split = 'val', 'validation', split)"))


def render_mixed(
    mixed: DataFrame, tasks: Sequence[Task], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and each row's training ``text``, which is null for unknown tasks."""
    return with_task(mixed).select(
        *keep_cols,
        by_task(get_available_tasks(mixed, tasks), Task.training_text).alias("text"),
    )


def _as_string(name: str) -> Column:
    return col(name).cast("string")
