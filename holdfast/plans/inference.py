"""Batch inference jobs that run checkpoints on a test set. Generations are written before any downstream use."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from holdfast.errors import MissingColumnsError
from holdfast.functions.answers import extract_answer
from holdfast.operators import generation, scoring
from holdfast.operators.generation import (
    GREEDY,
    CheckpointSet,
    GenerationSettings,
    generate,
    group_runs_into_passes,
    result_schema,
)
from holdfast.operators.next_tokens import LanguageModels, decode_prompts
from holdfast.operators.ordering import get_latest_records
from holdfast.session import run_concurrently
from holdfast.sources import csv_files, results
from holdfast.sources.generations import GenerationStore
from holdfast.sources.incremental import RunTable
from holdfast.sources.outputs import Output, Tables, fingerprint
from holdfast.sources.storage import Folder, frees_scratch, write_table
from holdfast.tasks import QA, Task


def generate_predictions(
    examples: DataFrame,
    checkpoints: CheckpointSet,
    run: str,
    output: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Generate predictions for the test examples with a single checkpoint.

    The ``predictions`` are written as Parquet and exported from there to ``result.csv`` in example
    order, so the model runs only once and both outputs contain the same generations.
    """
    generated_df = generate(
        scoring.held_out(examples), checkpoints, [run], settings, task
    ).drop("run")
    with Output(examples.sparkSession, output).publish(run=run) as folder:
        predictions_df = write_table(generated_df, f"{folder}/predictions")
        csv_files.write_csv(
            predictions_df.orderBy("example_id"), f"{folder}/result.csv"
        )
    return {"predictions": predictions_df}


@frees_scratch
def generate_from_file(
    spark: SparkSession,
    test_csv: str,
    checkpoints: CheckpointSet,
    run: str,
    output: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Generate a prediction for every record in a CSV test set. IDs and labels are not required.

    ``result.csv`` and ``predictions`` keep all input columns, regardless of name, and add the three result columns.
    """
    header, records_df = csv_files.read_records(spark, test_csv)
    if missing_cols := [name for name in task.inputs if name not in header]:
        raise MissingColumnsError(
            f"{test_csv}: missing column(s) {', '.join(missing_cols)}"
        )
    records_df = records_df.withColumn("header", lit(header))
    generated_df = generation.generate_for_records(
        records_df, checkpoints, run, settings, task
    )
    header += [name for name in generation.RESULT_COLUMNS if name not in header]
    with Output(spark, output).publish(run=run, header=header) as folder:
        stored_df = write_table(generated_df.drop("header"), f"{folder}/records")
        metadata_cols = {
            "file_path": lit("result.csv"),
            "header": lit(header),
            "n_records": lit(n_records := stored_df.count()),
        }
        export_df = (
            stored_df
            if n_records
            else spark.range(1).selectExpr(
                "bigint(NULL) AS row_no", "split(NULL, '') AS cells"
            )
        )
        csv_files.write_records(export_df.withColumns(metadata_cols), folder)
    return {
        "predictions": stored_df.select(
            [col("cells")[index].alias(name) for index, name in enumerate(header)]
        )
    }


def generate_runs(
    examples: DataFrame,
    checkpoints: CheckpointSet,
    output: str,
    runs: Sequence[str] | None = None,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Generate test predictions for each of ``runs`` (default: all) and return the ``results`` of every stored run.

    Each run is always regenerated and stored with its ``checkpoint`` version and settings. For incremental
    generation, see :func:`holdfast.plans.refresh.refresh_results`.
    """
    test_df = scoring.held_out(examples)
    versions = checkpoints.versions
    table = RunTable(examples.sparkSession, output, result_schema(test_df))
    for run_group in group_runs_into_passes(
        checkpoints, checkpoints.runs if runs is None else runs
    ):
        generated_df = generate(test_df, checkpoints, run_group, settings, task)
        table.replace(
            generated_df,
            {
                run: {"checkpoint": versions.get(run), **asdict(settings)}
                for run in run_group
            },
        )
    return {"results": table.read()}


def generate_decodings(
    examples: DataFrame,
    models: LanguageModels,
    output: str,
    decodings: Mapping[str, GenerationSettings],
    task: Task = QA,
) -> Tables:
    """Generate continuations of the test prompts for every run and named decoding configuration in one pass.

    For each name, writes and returns a table partitioned by run, with the example columns plus ``prompt``,
    ``prediction`` and ``raw_generation``. ``generations`` holds the results in wide format, with one struct column
    per name that also includes the generated token ``ids``.
    """
    spark = examples.sparkSession
    test_df = scoring.held_out(examples).drop("run", *generation.RESULT_COLUMNS)
    prompts_df = generation.with_prompt(test_df, task).select(
        "example_id", "prompt", struct("*").alias("example")
    )

    def build_result_columns(index: int) -> dict[str, Column]:
        text = concat("prompt", col("_decoded")[index].continuation)
        return {"prediction": extract_answer(text, task), "raw_generation": text}

    def build_result_struct(index: int, name: str) -> Column:
        text_cols = [
            value.alias(field) for field, value in build_result_columns(index).items()
        ]
        return struct(col("_decoded")[index].ids.alias("ids"), *text_cols).alias(name)

    metadata = {
        "checkpoints": dict(models.versions),
        "settings": {name: asdict(settings) for name, settings in decodings.items()},
    }
    with Output(spark, output).publish(**metadata) as folder:
        stored_df = write_table(
            decode_prompts(prompts_df, models, list(decodings.values())),
            f"{folder}/generations",
        )

        def export_decoding(index: int, name: str) -> DataFrame:
            results_df = (
                stored_df.select("run", "example.*", "_decoded")
                .withColumns(build_result_columns(index))
                .drop("_decoded")
            )
            return write_table(
                results_df, f"{folder}/{csv_files.to_file_name(name)}", "run"
            )

        exported_dfs = run_concurrently(
            spark, *[partial(export_decoding, *pair) for pair in enumerate(decodings)]
        )
    wide_df = stored_df.select(
        "run",
        "example_id",
        *[build_result_struct(*pair) for pair in enumerate(decodings)],
    )
    return dict(zip(decodings, exported_dfs), generations=wide_df)


def resume_generation(
    examples: DataFrame,
    generations: DataFrame,
    checkpoints: CheckpointSet,
    output: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Complete the ``results`` of all checkpoints, generating only rows that are neither stored nor in ``generations``.

    ``origin`` is ``kept`` for rows reused from the latest successful attempt and ``generated`` for new rows.
    An interruption loses at most one chunk of model calls. ``(run, example_id)`` pairs that fail again are returned
    in ``failed`` and retried on the next invocation. Results stored by another checkpoint version are ignored;
    ``generations`` are accepted without a version check.
    """
    test_df = scoring.held_out(examples)
    key_cols = ["run", "example_id"]
    schema = "run string, example_id bigint, origin string, prediction string, raw_generation string"
    store = GenerationStore(examples.sparkSession, output, schema, checkpoints.versions)

    successful_df = generations.where(col("run").isin(list(checkpoints.runs))).where(
        "raw_generation IS NOT NULL"
    )
    latest_df = get_latest_records(
        successful_df.select(*key_cols, "generation_id", "raw_generation"),
        key_cols,
        "generation_id",
    )
    reused_df = latest_df.join(store.read(), key_cols, "left_anti").join(
        test_df, "example_id", "left_semi"
    )
    store.add(
        reused_df.withColumns(
            {
                "origin": lit("kept"),
                "prediction": extract_answer("raw_generation", task),
            }
        )
    )

    prompts_df = generation.with_prompt(test_df, task).select(
        "example_id", "prompt", lit("generated").alias("origin")
    )
    store.complete(prompts_df, checkpoints, checkpoints.runs, settings, task)
    return {"results": store.read(), "failed": store.failed().select(key_cols)}


@frees_scratch
def evaluate_checkpoints(
    examples: DataFrame,
    checkpoints: CheckpointSet,
    families: DataFrame,
    root: str,
    batch: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Write each checkpoint's result to the dated folder ``<root>/<batch>``, then write ``scores`` for those files.

    A result is reused only if it is complete and its checkpoint version, test set, task and settings all match.
    Otherwise it is archived and regenerated. An interruption loses at most one chunk of model calls. Calls listed
    in ``failed`` are scored as incorrect, and only those are retried on the next invocation.
    """
    spark = examples.sparkSession
    batch_path = f"{root}/{csv_files.to_file_name(batch)}"
    test_df = scoring.held_out(examples).drop(
        "batch", "run", *generation.RESULT_COLUMNS
    )
    gold = scoring.get_gold_set(examples, task)
    schema = result_schema(test_df)
    input_digest = _compute_digest(
        fingerprint(test_df), test_df.dtypes, asdict(task), asdict(settings)
    )
    versions = generation.resolve_checkpoint_versions(checkpoints)
    store = GenerationStore(
        spark,
        f"{batch_path}/_generations/{input_digest}",
        schema.toNullable().toDDL(),
        versions,
    )

    run_digests = {
        run: _compute_digest(input_digest, versions[run]) for run in checkpoints.runs
    }
    if pending_runs := {
        run: digest
        for run, digest in run_digests.items()
        if not results.is_result_complete(spark, root, batch, run, digest)
    }:
        store.complete(
            generation.with_prompt(test_df, task),
            checkpoints,
            list(pending_runs),
            settings,
            task,
        )
        _export_results(store, pending_runs, root, batch)

    predictions_df = results.scan_results(
        spark, root, batch, checkpoints.runs, schema[1:]
    )
    graded_df = scoring.grade(
        predictions_df.select("run", "example_id", "prediction"), gold, task
    )
    with Output(spark, f"{batch_path}/scores").publish() as folder:
        scores_df = write_table(
            scoring.compute_run_retention(graded_df, gold, families), folder
        )
    return {"scores": scores_df, "failed": store.failed().select("run", "example_id")}


def _export_results(
    store: GenerationStore, run_digests: Mapping[str, str], root: str, batch: str
) -> None:
    """Export results through a staging folder so that each replaces the previous one only when fully written."""
    results_df = store.read()
    failed_df = store.failed().drop("failed_prompt")
    spark = results_df.sparkSession
    incomplete_runs = {row.run for row in failed_df.select("run").distinct().collect()}
    results_df = (
        results_df.unionByName(failed_df) if incomplete_runs else results_df
    ).where(col("run").isin(list(run_digests)))
    with Folder(spark, root).temporary_child("_staging") as staging:
        csv_files.write_csv_tables(
            results_df.orderBy("run", "example_id"),
            ["run"],
            staging.path,
            csv_files.to_file_name,
        )
        for run, digest in run_digests.items():
            results.set_aside(spark, root, batch, run)
            if (staged_result := staging / csv_files.to_file_name(run)).exists():
                staged_result.move_to(
                    Folder(spark, root) / results.result_path(batch, run)
                )
            if run not in incomplete_runs:
                results.mark_result_complete(spark, root, batch, run, digest)


def _compute_digest(*values: object) -> str:
    return sha256(json.dumps(values).encode()).hexdigest()[:32]
