from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from holdfast.models import baselines, softmax
from holdfast.models.schedule import Convergence
from holdfast.plans.classifiers import ForgettingExperiment, train_baseline
from holdfast.queries import inputs, learning
from holdfast.session import create_local_df
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table
from holdfast.tasks import QA, STRESS
from tests.support import data_dir, rows


def held_out_labels(spark, folder, task):
    """Return the valid test labels and the accuracy of always predicting the training majority class."""
    examples = rows(
        inputs.source(spark, folder, task).select("example_id", "split", task.target())
    )
    valid_rows = [row for row in examples if row[2] in task.classes]
    ((majority_label, _),) = Counter(
        label for _, split, label in valid_rows if split == "train"
    ).most_common(1)
    test_labels = {key: label for key, split, label in valid_rows if split == "test"}
    return test_labels, accuracy(defaultdict(lambda: majority_label), test_labels)


def accuracy(predictions, labels):
    return sum(predictions[key] == label for key, label in labels.items()) / len(labels)


def test_qa_baseline_beats_majority_class(spark):
    labels, majority_acc = held_out_labels(spark, data_dir("sf0.1"), QA)
    assert (
        accuracy(
            dict(rows(learning.learn_qa_classifier(spark, data_dir("sf0.1")))), labels
        )
        > majority_acc + 0.2
    )


def test_stress_baseline_beats_majority_class(spark):
    labels, majority_acc = held_out_labels(spark, data_dir("sf0.1"), STRESS)
    result = rows(learning.learn_stress_classifier(spark, data_dir("sf0.1")))
    assert all(
        0 <= probability <= 1 and (probability >= 0.5) == (label == "Stress")
        for _, probability, label in result
    )
    assert (
        accuracy({key: label for key, _, label in result}, labels) > majority_acc + 0.25
    )


@pytest.mark.parametrize(
    "classifier", [baselines.naive_bayes, baselines.logistic_regression]
)
def test_empty_class_does_not_shift_label_indices(spark, output, classifier):
    data = [
        (n, "train", word, None, label)
        for n, (word, label) in enumerate([("never", "no"), ("perhaps", "C")] * 5)
    ]
    data += [
        (20, "test", "Perhaps!", None, None),
        (21, "val", None, "never", "no"),
        (22, "test", "never", "", "yes"),
    ]
    schema = "example_id bigint, split string, question string, context string, final_decision string"
    outputs = train_baseline(
        create_local_df(spark, data, schema), QA, classifier(), output
    )
    assert rows(outputs["predictions"], "example_id", "prediction") == [
        (20, "Maybe"),
        (21, "No"),
        (22, "No"),
    ]
    assert rows(outputs["accuracy"]) == [("test", 1, 0, 0.0), ("val", 1, 1, 1.0)]


def test_second_task_causes_forgetting_and_replay_mitigates_it(spark):
    labels, majority_acc = held_out_labels(spark, data_dir("sf0.1"), QA)
    predictions_by_run = defaultdict(dict)
    class_by_letter = dict(zip(QA.letters, QA.classes))
    for run, key, letter in rows(
        learning.learn_sequential_forgetting(spark, data_dir("sf0.1"))
    ):
        predictions_by_run[run][key] = class_by_letter[letter]
    scores = {
        run: accuracy(predictions, labels)
        for run, predictions in predictions_by_run.items()
    }
    assert scores["qa"] > majority_acc + 0.2
    assert scores["qa"] > scores["stress-replay"] > scores["stress"] + 0.1


def test_training_ignores_test_labels_and_partitioning_and_reuses_completed_stage(
    spark, odd_dir, tmp_path
):
    questions = read_table(spark, odd_dir, "qa_examples")
    posts = read_table(spark, odd_dir, "stress_posts")
    masked = questions.withColumn(
        "final_decision", expr("if(split = 'test', NULL, final_decision)")
    ).repartition(5)

    def run_comparison(qa_df, name):
        outputs = ForgettingExperiment(
            qa_df, posts, QA, STRESS, f"{tmp_path}/{name}"
        ).compare()
        assert rows(outputs["scores"], "run", "parent_run") == [
            ("qa", None),
            ("stress", "qa"),
            ("stress-replay", "qa"),
        ]
        return rows(outputs["letters"], "run", "example_id", "letter")

    first_stage = ForgettingExperiment(
        questions, posts, QA, STRESS, f"{tmp_path}/stopped"
    ).first_stage()
    assert run_comparison(questions, "stopped") == run_comparison(masked, "fresh")
    assert list(tmp_path.glob("stopped/runs/qa/v*")) == [Path(first_stage)]


def test_weights_are_independent_of_partition_count_and_jointly_trained_models(
    spark, sample_dir
):
    encoded = softmax.encode_examples(inputs.source(spark, sample_dir, QA), QA, 0)
    examples = materialize(encoded.withColumn("min_percent", col("example_id") % 2))
    validation = examples.where("split = 'val'")
    settings = Convergence(tolerance=0.05, batch_size=300)
    (single,) = softmax.train(
        examples.repartition(8), validation, softmax.init_weights(), settings
    )
    joint = softmax.train(
        examples.repartition(64),
        validation.repartition(5),
        softmax.init_weights(),
        settings,
        [0, 1],
    )
    assert (
        single.weights.any()
        and (single.weights == joint[0].weights).all()
        and (single.weights != joint[1].weights).any()
    )
    assert single.log == joint[0].log and [step for step, *_ in single.log] == list(
        range(0, 2 * len(single.log), 2)
    )


def test_logged_losses_decrease_each_epoch_until_convergence(spark, sample_dir, output):
    questions = read_table(spark, sample_dir, "qa_examples")
    posts = read_table(spark, sample_dir, "stress_posts")
    (second_stage,) = (
        ForgettingExperiment(questions, posts, QA, STRESS, output)
        .second_stages({"stress": 0})
        .values()
    )
    _, losses, eval_losses = zip(
        *rows(spark.read.parquet(f"{second_stage}/log"), "epoch", "loss", "eval_loss")
    )
    *drops, last_drop = -np.diff(eval_losses)
    assert (
        len(drops) > 4
        and min(drops) >= Convergence().tolerance > last_drop > 0
        and (np.diff(losses[1:]) < 0).all()
    )


def test_overshooting_epoch_is_rolled_back_without_validation_rows(spark, sample_dir):
    examples = softmax.encode_examples(
        inputs.source(spark, sample_dir, QA), QA, 0
    ).withColumn("min_percent", lit(0))
    (result,) = softmax.train(
        examples,
        examples.limit(0),
        softmax.init_weights(),
        Convergence(0.1, learning_rate=64),
    )
    predictions = softmax.with_probabilities(
        examples.where("target IS NOT NULL"), [result.weights]
    )
    assert predictions.selectExpr("-avg(ln(probabilities[target]))").first()[0] < 0.5


def test_replay_search_selects_lowest_percent_meeting_retention_target(
    spark, sample_dir, output
):
    questions = read_table(spark, sample_dir, "qa_examples")
    posts = read_table(spark, sample_dir, "stress_posts")
    experiment = ForgettingExperiment(questions, posts, QA, STRESS, output)

    def search(target):
        trials = {
            row.percent: row
            for row in experiment.search_replay(target)["trials"].collect()
        }
        return trials, [percent for percent, row in trials.items() if row.chosen]

    trials, (chosen_percent,) = search(0.8)
    assert (
        trials[chosen_percent].val_retention
        >= 0.8
        > trials[chosen_percent - 1].val_retention
    )
    assert not any(
        row.sufficient for percent, row in trials.items() if percent < chosen_percent
    )
    assert search(0)[1] == [0]
    assert search(5)[1] == []
