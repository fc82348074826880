"""Inference queries that use the ``model_tokens`` checkpoints in place of user-supplied models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.generation import GenerationSettings, build_requests
from holdfast.operators.scoring import held_out
from holdfast.plans import inference, uploads
from holdfast.queries import inputs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_tasks

SAMPLING = GenerationSettings(do_sample=True, temperature=0.7, top_p=0.9)


def generate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``qa`` checkpoint and return each test example with its prompt, prediction and raw generation."""
    qa, _ = read_tasks(spark, data_dir)
    examples = inputs.read_questions(spark, data_dir)
    checkpoints = inputs.checkpoints(spark, data_dir)
    output_path = scratch_path(spark, "predictions")
    return inference.generate_predictions(
        examples, checkpoints, "qa", output_path, task=qa
    )["predictions"]


def generate_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``qa`` checkpoint's three output columns to each uploaded test file and read the results back."""
    qa, _ = read_tasks(spark, data_dir)
    files = inputs.read_uploads(spark, data_dir)
    checkpoints = inputs.checkpoints(spark, data_dir)
    return uploads.generate_result_files(
        files, checkpoints, "qa", scratch_path(spark, "results"), task=qa
    )["results"]


def generate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an answer letter per checkpoint and test example, and extract the prediction from the full text."""
    qa, _ = read_tasks(spark, data_dir)
    examples = inputs.read_questions(spark, data_dir)
    checkpoints = inputs.checkpoints(spark, data_dir)
    results = inference.generate_runs(
        examples, checkpoints, scratch_path(spark, "runs"), task=qa
    )["results"]
    return results.selectExpr(
        "run",
        "example_id",
        "substring_index(raw_generation, ' ', -1) AS letter",
        "prediction",
    )


def resume_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse stored generations and backfill missing ones so every checkpoint covers every test example."""
    qa, _ = read_tasks(spark, data_dir)
    examples = inputs.read_questions(spark, data_dir)
    checkpoints = inputs.checkpoints(spark, data_dir)
    generations = read_table(spark, data_dir, "generations")
    output_path = scratch_path(spark, "resumed")
    return inference.resume_generation(
        examples, generations, checkpoints, output_path, task=qa
    )["results"]


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write result files to today's (UTC) batch folder and compute each checkpoint's accuracy and retention."""
    qa, _ = read_tasks(spark, data_dir)
    return inference.evaluate_checkpoints(
        inputs.read_questions(spark, data_dir),
        inputs.checkpoints(spark, data_dir),
        inputs.read_families(spark, data_dir),
        scratch_path(spark, "evaluation"),
        f"{datetime.now(UTC):%m%d}",
        task=qa,
    )["scores"]


def sampled_generation(
    spark: SparkSession, data_dir: str, settings: GenerationSettings = SAMPLING
) -> DataFrame:
    """Return a reproducibly sampled answer letter and all letter probabilities per checkpoint and test example."""
    qa, _ = read_tasks(spark, data_dir)
    checkpoints = inputs.checkpoints(spark, data_dir)
    requests = build_requests(
        held_out(inputs.read_questions(spark, data_dir)), checkpoints.runs, qa
    )
    probability_exprs = [
        f"choice.probabilities[{index}] AS p_{letter.lower()}"
        for index, letter in enumerate(qa.letters)
    ]
    choices = checkpoints.choose_letters(requests, settings, "choice")
    return choices.selectExpr("run", "example_id", *probability_exprs, "choice.letter")
