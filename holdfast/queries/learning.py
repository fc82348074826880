"""Queries for distributed model training and evaluation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap

from holdfast.functions.answers import normalize_answer
from holdfast.models import baselines
from holdfast.operators.generation import GenerationSettings
from holdfast.operators.next_tokens import LanguageModels
from holdfast.plans.classifiers import ForgettingExperiment, train_baseline
from holdfast.plans.evaluation import transfer_matrix, validation_losses
from holdfast.plans.inference import generate_decodings
from holdfast.plans.language_models import finetune_lineage
from holdfast.queries import inputs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_tasks, read_texts
from holdfast.tasks import QA, STRESS

FREE_TEXT = GenerationSettings(
    max_new_tokens=16, temperature=0.7, top_p=0.9, do_sample=True
)


def learn_qa_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes baseline and predict the answer to each test question."""
    label = initcap(normalize_answer(QA.label_column))
    output_path = scratch_path(spark, "qa-baseline")
    outputs = train_baseline(
        inputs.read_questions(spark, data_dir),
        QA,
        baselines.naive_bayes(),
        output_path,
        label,
    )
    return (
        outputs["predictions"]
        .where("split = 'test'")
        .select("example_id", "prediction")
    )


def learn_stress_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression baseline and predict the probability of stress for each test post."""
    posts = read_texts(spark, data_dir, "stress_posts")
    output_path = scratch_path(spark, "stress-baseline")
    predictions = train_baseline(
        posts, STRESS, baselines.logistic_regression(), output_path
    )["predictions"]
    return predictions.where("split = 'test'").selectExpr(
        "example_id", "probabilities[0] AS p_stress", "prediction"
    )


def learn_sequential_forgetting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test answer letters after training on the first task, then on the second with and without replay."""
    return (
        _build_experiment(spark, data_dir)
        .compare()["letters"]
        .select("run", "example_id", "letter")
    )


def smallest_sufficient_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the smallest replay fraction reaching 80% retention; return all trials and flag it as ``chosen``."""
    return _build_experiment(spark, data_dir).search_replay()["trials"]


def finetune_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a next-token model on the training folders in lineage order; report losses and forgetting per run."""
    return finetune_lineage(
        read_texts(spark, data_dir, "mixed_examples"),
        inputs.read_families(spark, data_dir),
        read_table(spark, data_dir, "model_tokens").where(
            col("run") == inputs.UNTUNED_RUN
        ),
        scratch_path(spark, "language-models"),
        inputs.UNTUNED_RUN,
        read_tasks(spark, data_dir),
    )["report"]


def generate_with_language_model(
    spark: SparkSession,
    data_dir: str,
    settings: GenerationSettings = FREE_TEXT,
    checkpoints: LanguageModels | None = None,
) -> DataFrame:
    """Generate greedy and sampled token IDs, plus the greedy text, for each checkpoint and test prompt."""
    qa, _ = read_tasks(spark, data_dir)
    checkpoints = checkpoints or inputs.load_language_models(spark, data_dir)
    output_path = scratch_path(spark, "free-text")
    decodings = {"greedy": replace(settings, do_sample=False), "sampled": settings}
    generations = generate_decodings(
        inputs.read_questions(spark, data_dir), checkpoints, output_path, decodings, qa
    )["generations"]
    token_id_exprs = [f"{name}.ids AS {name}_ids" for name in decodings]
    return generations.selectExpr(
        "run",
        "example_id",
        *token_id_exprs,
        "greedy.raw_generation",
        "greedy.prediction",
    )


def checkpoint_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's next-token loss, entropy and accuracy on both tasks' validation sets."""
    return validation_losses(
        *_load_evaluation_inputs(spark, data_dir), scratch_path(spark, "losses")
    )["evaluation"]


def task_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each checkpoint's accuracy with its parent's on both test sets, predicting the most likely label."""
    return transfer_matrix(
        *_load_evaluation_inputs(spark, data_dir), scratch_path(spark, "transfer")
    )["scores"]


def _load_evaluation_inputs(spark: SparkSession, data_dir: str) -> tuple:
    datasets = [
        (task, inputs.source(spark, data_dir, task, read_texts))
        for task in read_tasks(spark, data_dir)
    ]
    return (
        datasets,
        inputs.load_language_models(spark, data_dir),
        inputs.read_families(spark, data_dir),
    )


def _build_experiment(spark: SparkSession, data_dir: str) -> ForgettingExperiment:
    questions = inputs.read_questions(spark, data_dir)
    posts = read_texts(spark, data_dir, "stress_posts")
    return ForgettingExperiment(
        questions,
        posts,
        *read_tasks(spark, data_dir),
        scratch_path(spark, "forgetting"),
    )
