"""Queries that measure catastrophic forgetting and the accuracy recovered by replay."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import agreement, breakdowns, forgetting, scoring
from holdfast.queries import inputs
from holdfast.sources.tables import read_table, read_texts


def answer_form_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's answers by format, to distinguish formatting errors from knowledge loss."""
    gold = inputs.read_gold(spark, data_dir)
    return breakdowns.answer_forms(
        inputs.load_graded_answers(spark, data_dir, gold), gold
    )


def echoed_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how answer markers in the echoed prompt affect each run's score."""
    return scoring.audit_prompt_echo(
        read_texts(spark, data_dir, "generations"), inputs.read_gold(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of gold labels and predictions."""
    gold = inputs.read_gold(spark, data_dir)
    return breakdowns.confusion_matrix(
        inputs.load_graded_answers(spark, data_dir, gold), gold
    )


def class_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and retention for each run and class."""
    gold = inputs.read_gold(spark, data_dir)
    return breakdowns.class_retention(
        inputs.load_graded_answers(spark, data_dir, gold),
        gold,
        inputs.read_families(spark, data_dir),
    )


def retention_by_context_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and retention for each context-length decile of the test set."""
    gold = breakdowns.add_length_deciles(read_table(spark, data_dir, "qa_examples"))
    return breakdowns.compute_retention_by_length(
        inputs.load_graded_answers(spark, data_dir, gold),
        gold,
        inputs.read_families(spark, data_dir),
    )


def forgetting_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples each run retained, forgot and gained relative to its parent."""
    return forgetting.count_transitions(*_load_comparison_inputs(spark, data_dir))


def most_forgotten_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 test examples ranked by the number of runs that forgot them."""
    bitmaps, _, families = _load_comparison_inputs(spark, data_dir)
    examples = scoring.held_out(read_table(spark, data_dir, "qa_examples"))
    most_forgotten = forgetting.find_most_forgotten(bitmaps, families).join(
        examples, "example_id"
    )
    return most_forgotten.select(
        "example_id", "place", "question", "final_decision", "n_known", "n_forgotten"
    )


def replay_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the baseline run's accuracy drop that each of its variants recovers."""
    return forgetting.replay_benefit(*_load_comparison_inputs(spark, data_dir))


def ancestor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's retention relative to every ancestor in its lineage."""
    return forgetting.ancestor_retention(*_load_comparison_inputs(spark, data_dir))


def bootstrap_retention_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's retention, to distinguish forgetting from test-set noise."""
    return forgetting.compute_retention_interval(
        forgetting_transitions(spark, data_dir)
    )


def rerun_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the answers that change between consecutive dated batches of the same run."""
    return agreement.rerun_drift(inputs.read_predictions(spark, data_dir))


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between runs to detect copied results."""
    return agreement.run_agreement(
        inputs.load_graded_answers(spark, data_dir, inputs.read_gold(spark, data_dir))
    )


def _load_comparison_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    gold = inputs.read_gold(spark, data_dir)
    return (
        forgetting.build_correctness_bitmaps(
            inputs.load_graded_answers(spark, data_dir, gold)
        ),
        gold,
        inputs.read_families(spark, data_dir),
    )
