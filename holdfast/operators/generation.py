"""Batch inference: generate text from prompts and extract the answers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    expr,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from holdfast.errors import InputError, require_columns
from holdfast.functions.answers import extract_answer
from holdfast.functions.text import null_if_empty
from holdfast.operators.sampling import DEFAULT_SEED
from holdfast.sources.csv_records import get_cell_by_name
from holdfast.tasks import QA, Task

RESULT_COLUMNS = ("prompt", "prediction", "raw_generation")


@dataclass(frozen=True)
class GenerationSettings:
    """Text generation parameters. Decoding is greedy unless ``do_sample`` is set."""

    max_new_tokens: int = 16
    temperature: float = 1.0
    top_p: float = 1.0
    do_sample: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.max_new_tokens < 1:
            raise ValueError("max_new_tokens must be at least 1")
        if self.do_sample and not (self.temperature > 0 and 0 < self.top_p <= 1):
            raise ValueError(
                "sampling needs a positive temperature and a top_p above 0 and at most 1"
            )

    def row_seed(self) -> Column:
        """Return a deterministic seed per run and example, so that a retried task samples the same answers."""
        return xxhash64(lit(self.seed), "run", "example_id")


GREEDY = GenerationSettings()


class CheckpointSet(Protocol):
    """A set of named models; see :mod:`holdfast.models.checkpoints` for two implementations."""

    runs: Sequence[str]
    versions: Mapping[str, str]
    """Model version per run, where known. It changes whenever the model does and is stored with the results."""
    runs_per_pass: int
    """Preferred number of runs to batch into one inference pass."""
    calls_per_commit: int
    """Approximate number of model calls between commits of a resumable job; an interruption can lose this many."""

    def continue_prompts(
        self, requests: DataFrame, runs: Sequence[str], settings: GenerationSettings
    ) -> DataFrame:
        """Return one row per request and run, replacing the ``runs`` array with ``run`` and ``continuation``.

        Requests also have ``example_id`` and ``prompt``. The ``runs`` argument lists all runs that may occur.
        """


def require_checkpoints(checkpoints: CheckpointSet, runs: Sequence[str]) -> None:
    """Raise an ``InputError`` listing any ``runs`` that have no checkpoint."""
    if missing_runs := set(runs) - set(checkpoints.runs):
        raise InputError(f"no checkpoint for run(s) {', '.join(sorted(missing_runs))}")


def group_runs_into_passes(
    checkpoints: CheckpointSet, runs: Sequence[str]
) -> list[Sequence[str]]:
    """Split ``runs`` into batches that are generated and committed together."""
    batch_size = checkpoints.runs_per_pass
    return [
        runs[start : start + batch_size] for start in range(0, len(runs), batch_size)
    ]


def resolve_checkpoint_versions(checkpoints: CheckpointSet) -> dict[str, str]:
    """Return each run's version. Unknown versions get a unique placeholder so that no stored result matches."""
    return {
        run: checkpoints.versions.get(run, f"unknown-{uuid4().hex}")
        for run in checkpoints.runs
    }


def version_of_run(versions: Mapping[str, str]) -> Column:
    """Look up the version of each row's ``run``; null if it has none."""
    version_map = create_map(*[lit(text) for pair in versions.items() for text in pair])
    return try_element_at(version_map.cast("map<string, string>"), "run")


def generate(
    examples: DataFrame,
    checkpoints: CheckpointSet,
    runs: Sequence[str] | None = None,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> DataFrame:
    """Run inference for each example and run, returning ``run``, the input columns and :data:`RESULT_COLUMNS`.

    ``raw_generation`` is the prompt followed by the continuation. It is null where the model call failed.
    """
    runs = list(checkpoints.runs if runs is None else runs)
    examples = examples.drop("run", *RESULT_COLUMNS)
    results = run_inference(
        build_requests(examples, runs, task), checkpoints, runs, settings, task
    )
    return results.select(
        "run", *[f"`{name}`" for name in examples.columns], *RESULT_COLUMNS
    )


def generate_for_records(
    records: DataFrame,
    checkpoints: CheckpointSet,
    run: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> DataFrame:
    """Run inference on CSV records, appending :data:`RESULT_COLUMNS` to their ``header`` and ``cells``.

    Records also have a ``row_no``. The CSV columns stay inside ``cells``, so they may have any names.
    A CSV column with the same name as a result column is overwritten in place.
    """
    record_id = xxhash64(
        *[name for name in ("file_path", "row_no") if name in records.columns]
    )
    inputs = [get_cell_by_name(lit(name)).alias(name) for name in task.inputs]
    examples = records.select(
        struct("*").alias("_record"), record_id.alias("example_id"), *inputs
    )
    results = generate(examples, checkpoints, [run], settings, task).select(
        "_record.*", *RESULT_COLUMNS
    )

    def resolve_cell(name: Column, original_value: Column) -> Column:
        result_value = coalesce(
            *[when(name == column, null_if_empty(column)) for column in RESULT_COLUMNS]
        )
        return when(name.isin(*RESULT_COLUMNS), result_value).otherwise(original_value)

    updated_columns = {
        "header": result_header(),
        "cells": zip_with(result_header(), "cells", resolve_cell),
    }
    return results.withColumns(updated_columns).drop(*RESULT_COLUMNS)


def result_header() -> Column:
    """Return a file's ``header`` with any missing :data:`RESULT_COLUMNS` appended."""
    return concat("header", array_except(lit(list(RESULT_COLUMNS)), "header"))


def with_prompt(examples: DataFrame, task: Task = QA) -> DataFrame:
    """Add each example's ``prompt``. No label is needed."""
    return require_columns(
        examples, ["example_id", *task.inputs], "test examples"
    ).withColumn("prompt", task.prompt())


def build_requests(
    examples: DataFrame, runs: Sequence[str], task: Task = QA
) -> DataFrame:
    """Build inference requests by adding each example's ``prompt`` and target ``runs``."""
    return with_prompt(examples, task).withColumn(
        "runs", lit(list(runs)).cast("array<string>")
    )


def drop_completed_requests(
    requests: DataFrame, completed: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Remove the ``(run, example_id)`` pairs listed in ``completed`` from ``requests``."""
    completed_runs = (
        completed.where(col("run").isin(list(runs)))
        .groupBy("example_id")
        .agg(collect_set("run").alias("_done"))
    )
    pending_runs = expr("array_except(runs, coalesce(_done, array()))")
    joined = requests.join(completed_runs, "example_id", "left")
    return joined.withColumn("runs", pending_runs).where("size(runs) > 0").drop("_done")


def run_inference(
    requests: DataFrame,
    checkpoints: CheckpointSet,
    runs: Sequence[str],
    settings: GenerationSettings,
    task: Task,
) -> DataFrame:
    """Return one row per request and run, with its ``raw_generation`` and the extracted ``prediction``."""
    require_checkpoints(checkpoints, runs)
    continuations = checkpoints.continue_prompts(requests, runs, settings)
    generations = continuations.withColumn(
        "raw_generation", concat("prompt", "continuation")
    )
    return generations.withColumn("prediction", extract_answer("raw_generation", task))


def result_schema(examples: DataFrame) -> StructType:
    """Return the output schema of :func:`generate` for ``examples``."""
    inputs = examples.drop("run", *RESULT_COLUMNS)
    return inputs.selectExpr(
        "string(NULL) AS run",
        "*",
        *[f"string(NULL) AS {name}" for name in RESULT_COLUMNS],
    ).schema
