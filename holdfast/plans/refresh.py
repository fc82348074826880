"""Incremental refresh of stored results as checkpoints are retrained and test examples are edited."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sha2,
    struct,
    when,
)

from holdfast.functions.answers import extract_answer
from holdfast.operators import generation
from holdfast.operators.generation import (
    GREEDY,
    CheckpointSet,
    GenerationSettings,
    group_runs_into_passes,
    with_prompt,
)
from holdfast.operators.scoring import held_out
from holdfast.sources.generations import generate_in_chunks
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.outputs import Output, Tables, version_number
from holdfast.sources.storage import Folder
from holdfast.tasks import QA, Task

_RESULT_KEYS = ["run", "example_id"]
_PROVENANCE_COLUMNS = ["checkpoint", "prompt_sha256", "settings"]
_SCHEMA = (
    "run string, example_id bigint, attempt int, checkpoint string, prompt_sha256 string, settings string, "
    "old_prediction string, prediction string, raw_generation string"
)


def refresh_results(
    examples: DataFrame,
    checkpoints: CheckpointSet,
    output: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Refresh the results in ``output``, running inference only for missing or stale answers.

    Each answer is stored with the ``checkpoint`` version, ``prompt_sha256`` and ``settings`` that produced it, and is
    stale once any of them changes. Returns the ``results`` of all checkpoints for the test examples, whose ids must
    be unique. ``origin`` is ``generated`` for answers produced since the last completed refresh and ``kept``
    otherwise; ``old_prediction`` is the prediction as of that refresh.

    Answers are upserted one chunk at a time, so an interruption leaves the table readable and loses at most one
    chunk. Failed ``(run, example_id)`` pairs are returned in ``failed``, not ``results``, and retried next refresh.
    """
    spark = examples.sparkSession
    versions = generation.resolve_checkpoint_versions(checkpoints)
    table = get_results_table(spark, output)
    refreshes = Output(spark, f"{output}/refreshes")
    last_completed_attempt = next(
        (version_number(path) for path, _ in refreshes.versions()), 0
    )
    config = {
        "checkpoint": generation.version_of_run(versions),
        "settings": lit(json.dumps(asdict(settings))),
    }
    matches_config = (col("checkpoint") == config["checkpoint"]) & (
        col("settings") == config["settings"]
    )
    prompts = with_prompt(held_out(examples), task).select("example_id", "prompt")
    prompts = prompts.withColumn("prompt_sha256", sha2("prompt", 256))

    def read_results() -> DataFrame:
        is_new = col("attempt") > last_completed_attempt
        return table.read().withColumns(
            {
                "same_recipe": matches_config,
                "origin": when(is_new, "generated").otherwise("kept"),
                "old_prediction": when(is_new, col("old_prediction")).otherwise(
                    col("prediction")
                ),
            }
        )

    with refreshes.publish(checkpoints=versions, **asdict(settings)) as folder:
        # Create the folder to reserve this attempt number, so the next attempt takes precedence even after a crash.
        attempt = version_number(Folder(spark, folder).create().path)
        old_prediction = expr(
            "get(filter(known, own -> own.run = run), 0).old_prediction"
        )
        audit_columns = {
            **config,
            "attempt": lit(attempt),
            "old_prediction": old_prediction,
        }

        def upsert_answers(answers: DataFrame) -> None:
            table.merge(
                answers.where("raw_generation IS NOT NULL").withColumns(audit_columns)
            )

        for runs in group_runs_into_passes(checkpoints, checkpoints.runs):
            generate_in_chunks(
                _find_pending_prompts(prompts, read_results(), runs),
                checkpoints,
                runs,
                settings,
                task,
                upsert_answers,
            )

    up_to_date = (
        read_results()
        .where("same_recipe")
        .join(prompts, ["example_id", "prompt_sha256"], "left_semi")
    )
    results = up_to_date.withColumn(
        "prediction", extract_answer("raw_generation", task)
    )
    return {
        "results": results.select(
            *_RESULT_KEYS,
            "origin",
            "old_prediction",
            "prediction",
            "raw_generation",
            *_PROVENANCE_COLUMNS,
        ),
        "failed": _find_pending_prompts(
            prompts, read_results(), checkpoints.runs
        ).select(explode("runs").alias("run"), "example_id"),
    }


def get_results_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of the latest answer and its provenance for each ``(run, example_id)``.

    The table includes stale answers and is safe to read at any time.
    """
    return KeyedTable(spark, f"{output}/results", _SCHEMA, _RESULT_KEYS, "attempt")


def _find_pending_prompts(
    prompts: DataFrame, results: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Return the prompts whose answer is missing or stale for any of ``runs``.

    Adds ``runs`` (the runs still pending) and ``known`` (stored result metadata for all requested runs).
    """
    metadata = struct("run", "same_recipe", "prompt_sha256", "old_prediction")
    existing = (
        results.where(col("run").isin(list(runs)))
        .groupBy("example_id")
        .agg(collect_list(metadata).alias("known"))
    )
    completed_runs = expr(
        "coalesce(filter(known, own -> own.same_recipe AND own.prompt_sha256 = prompt_sha256).run, array())"
    )
    pending_runs = array_except(lit(list(runs)).cast("array<string>"), completed_runs)
    return (
        prompts.join(existing, "example_id", "left")
        .withColumn("runs", pending_runs)
        .where("size(runs) > 0")
    )
