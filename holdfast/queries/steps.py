"""Individual pipeline steps, each run over a full table, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import logs, mixing, profiles, routing, sampling
from holdfast.operators.generation import generate
from holdfast.operators.ordering import number_rows
from holdfast.operators.routing import FOLDER_SPLIT_KEYS
from holdfast.operators.scoring import held_out
from holdfast.queries import inputs
from holdfast.sources import csv_files, datasets
from holdfast.sources.storage import scratch_path, write_table
from holdfast.sources.tables import read_table, read_tasks, read_texts
from holdfast.tasks import QA, STRESS


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the stress posts with their dataset name."""
    return mixing.tag_source(read_table(spark, data_dir, "stress_posts"), STRESS.name)


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples in each dataset."""
    return profiles.compute_dataset_sizes(inputs.read_source_examples(spark, data_dir))


def ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the QA examples by exact ratio and return both the stored and the new split."""
    examples = read_table(spark, data_dir, "qa_examples")
    return sampling.split_by_ratio(examples, name="new_split").select(
        "example_id", "split", "new_split"
    )


def replay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 15% sample of QA training rows used by the replay variant."""
    return mixing.sample_replay_rows(inputs.source(spark, data_dir, QA))


def replay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stress dataset with the replay sample; each row has nulls in the other task's columns."""
    mixed_df = mixing.build_replay_mix(
        inputs.source(spark, data_dir, STRESS), replay_sample(spark, data_dir)
    )
    return mixed_df.select("split", "dataset", "example_id", *inputs.MIXED_FIELDS)


def variant_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replay mix to a dataset folder and read it back. There is no shuffle, so row order is undefined."""
    root = scratch_path(spark, "variant")
    mixed_df = replay_mix(spark, data_dir)
    datasets.write_dataset(mixing.filter_training_rows(mixed_df), root, "stress-replay")
    datasets.write_dataset(
        mixed_df.where("split != 'train'").drop(*QA.columns), root, "stress-replay"
    )
    return datasets.read_dataset(spark, root, "stress-replay", mixed_df.schema).select(
        mixed_df.columns
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw generations to CSV and read them back."""
    path = scratch_path(spark, "generations")
    generations = read_table(spark, data_dir, "generations")
    csv_files.write_csv(generations, path)
    return csv_files.read_back(spark, path, generations.schema)


def task_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mixed row's dataset tag and the task it maps to."""
    return routing.with_task(read_table(spark, data_dir, "mixed_examples")).select(
        "row_id", "dataset", "task"
    )


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, zero-based row numbers to the mixed rows within each file."""
    df = read_table(spark, data_dir, "mixed_examples").select(
        "row_id", *FOLDER_SPLIT_KEYS
    )
    return number_rows(df, FOLDER_SPLIT_KEYS, ["row_id"])


def qa_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each QA example's label to its training target."""
    return read_table(spark, data_dir, "qa_examples").select(
        "example_id", QA.target().alias("target")
    )


def stress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stress post's label to its training target."""
    return read_table(spark, data_dir, "stress_posts").select(
        "example_id", STRESS.target().alias("target")
    )


def qa_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each QA example."""
    qa_task, _ = read_tasks(spark, data_dir)
    return read_table(spark, data_dir, "qa_examples").select(
        "example_id", qa_task.prompt().alias("prompt")
    )


def stress_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each stress post."""
    _, stress_task = read_tasks(spark, data_dir)
    return read_table(spark, data_dir, "stress_posts").select(
        "example_id", stress_task.prompt().alias("prompt")
    )


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every mixed row, including test rows, with its task's template. Unknown tags yield null text."""
    mixed_df = read_texts(spark, data_dir, "mixed_examples")
    return routing.render_mixed(
        mixed_df, read_tasks(spark, data_dir), ["row_id", *FOLDER_SPLIT_KEYS, "task"]
    )


def restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the rendered rows into their original file order."""
    return build_examples(spark, data_dir).orderBy(*FOLDER_SPLIT_KEYS, "row_id")


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the trainer's input texts, with their folder and split."""
    df = routing.select_trainer_splits(read_texts(spark, data_dir, "mixed_examples"))
    tasks = read_tasks(spark, data_dir)
    return routing.render_mixed(
        routing.with_task(df).where(routing.is_registered(tasks)),
        tasks,
        FOLDER_SPLIT_KEYS,
    )


def corpus_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the texts partitioned by folder and split, without row numbers, for a trainer that shuffles its input."""
    return write_table(
        project_text(spark, data_dir), scratch_path(spark, "texts"), *FOLDER_SPLIT_KEYS
    )


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw generation for every checkpoint and test example."""
    generations = _generate(spark, data_dir, runs=None)
    return generations.select("run", "example_id", "raw_generation")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the untuned model's prompt, prediction and raw generation to the test examples."""
    return _generate(spark, data_dir, [inputs.UNTUNED_RUN]).drop("run")


def normalize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested prediction with its normalized form, which maps option letters to labels."""
    normalized = QA.normalize("prediction").alias("normalized")
    return inputs.read_predictions(spark, data_dir).select(
        "prediction_id", "run", "prediction", normalized
    )


def exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each run's latest answer per gold example, excluding unanswered examples."""
    graded_df = inputs.load_graded_answers(
        spark, data_dir, inputs.read_gold(spark, data_dir)
    )
    return graded_df.where("in_gold").select(
        "run", "example_id", "answer", "label", "correct"
    )


def final_train_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final training metrics, unrounded."""
    snapshots = logs.get_final_snapshots(read_table(spark, data_dir, "trainer_logs"))
    return snapshots.select("run", "train_step", *logs.TRAIN_SNAPSHOT)


def final_eval_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final evaluation metrics, unrounded, or nulls if it has no evaluation rows."""
    snapshots = logs.get_final_snapshots(read_table(spark, data_dir, "trainer_logs"))
    return snapshots.select("run", "eval_step", *logs.EVAL_SNAPSHOT)


def _generate(spark: SparkSession, data_dir: str, runs: list[str] | None) -> DataFrame:
    qa_task, _ = read_tasks(spark, data_dir)
    return generate(
        held_out(inputs.read_questions(spark, data_dir)),
        inputs.checkpoints(spark, data_dir),
        runs,
        task=qa_task,
    )
