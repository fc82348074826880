import random

import numpy as np
import pytest

from holdfast.models import bigram
from holdfast.models.schedule import Schedule
from holdfast.operators.logs import find_best_eval_step
from holdfast.plans.language_models import finetune_lineage
from holdfast.queries import inputs, learning
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table, read_tasks
from tests.support import assert_same_rows, rows


def test_sharded_sparse_gradient_descent_matches_dense_reference(spark):
    vocab_size = 9
    rng = random.Random(5)
    schedule = Schedule(epochs=2, learning_rate=3.0)
    prior = np.arange(1, vocab_size + 1) / sum(range(1, vocab_size + 1))
    counts_by_part = {
        part: np.zeros((vocab_size, vocab_size))
        for part in range(-1, schedule.steps_per_epoch)
    }
    for table in counts_by_part.values():
        for _ in range(6):
            table[
                rng.randrange(vocab_size), rng.randrange(vocab_size)
            ] += rng.randrange(1, 40)

    def compute_probabilities():
        return prior * np.exp(boost) / (prior * np.exp(boost)).sum(1, keepdims=True)

    def compute_metrics(step, part):
        p = compute_probabilities()
        counts = counts_by_part[part]
        totals = (
            -(counts * np.log(p)).sum(),
            -counts.sum(1) @ (p * np.log(p)).sum(1),
            counts[range(vocab_size), p.argmax(1)].sum(),
        )
        return step, part, *(float(total / counts.sum()) for total in totals)

    boost, n_steps = (
        np.zeros((vocab_size, vocab_size)),
        schedule.epochs * schedule.steps_per_epoch,
    )
    expected_metrics = [compute_metrics(0, -1)]
    for step in range(1, n_steps + 1):
        part = (step - 1) % schedule.steps_per_epoch
        expected_metrics.append(compute_metrics(step, part))
        counts, n = counts_by_part[part], counts_by_part[part].sum(1, keepdims=True)
        learning_rate = schedule.rate_at((step - 0.5) / n_steps)
        boost = np.maximum(
            boost
            - learning_rate
            * (n * compute_probabilities() - counts)
            / (n + bigram.DAMPING),
            0,
        )
        expected_metrics += (
            [] if step % schedule.steps_per_epoch else [compute_metrics(step, -1)]
        )

    prior_df = create_local_df(
        spark, list(enumerate(prior)), "token_id bigint, prior double"
    )
    bigram_rows = [
        ("run", part, *pair, int(n))
        for part, table in counts_by_part.items()
        for pair, n in np.ndenumerate(table)
        if n
    ]
    table = create_local_df(
        spark,
        bigram_rows,
        "run string, part int, previous bigint, token_id bigint, n bigint",
    )
    checkpoint, step_metrics = bigram.Tuner(prior_df, len(bigram_rows), schedule).tune(
        table
    )
    expected_boosts = [
        ("run", *pair, float(value)) for pair, value in np.ndenumerate(boost) if value
    ]
    assert_same_rows(checkpoint.collect(), expected_boosts)
    assert_same_rows(
        rows(step_metrics, "step", "part", "loss", "entropy", "mean_token_accuracy"),
        expected_metrics,
    )


def test_each_run_starts_from_parent_checkpoint_and_fits_its_corpus(
    spark, sample_dir, output
):
    mixed = read_table(spark, sample_dir, "mixed_examples")
    families = inputs.read_families(spark, sample_dir)
    vocabulary = read_table(spark, sample_dir, "model_tokens").where("run = 'base'")
    outputs = finetune_lineage(
        mixed, families, vocabulary, output, "base", read_tasks(spark, sample_dir)
    )
    assert rows(outputs["report"], "run") == rows(mixed.select("folder").distinct())
    report = {
        row.run: row for row in outputs["report"].where("status = 'tuned'").collect()
    }
    assert (
        {run for (run,) in rows(outputs["checkpoints"], "run")}
        == set(report)
        >= {"qa", "stress", "stress-replay"}
    )
    for row in report.values():
        assert row.depth == 1 or row.first_task_loss_before == pytest.approx(
            report[row.parent_run].first_task_loss
        )
    assert report["qa"].first_task_loss < report["qa"].first_task_loss_before - 0.5
    assert report["qa"].first_task_loss < report["stress"].first_task_loss
    assert all(
        row.best_step > 0 for row in find_best_eval_step(outputs["log"]).collect()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_finetunes_only_folders_with_tuned_parent_and_known_tags(
    spark, request, tables
):
    report = learning.finetune_language_model(spark, request.getfixturevalue(tables))
    depths = {
        "qa": 1,
        "qa-a/b:%": 1,
        "qa-untrained": 1,
        "": 2,
        "stress": 2,
        "stress-replay": 2,
        "mood": 3,
    }
    assert dict(rows(report.where("status = 'tuned'"), "run", "depth")) == (
        depths if tables == "odd_dir" else {}
    )
    skipped_runs = {
        ("stress-bad", "unknown_task"),
        ("base", "no_parent"),
        ("lost", "no_checkpoint"),
    }
    assert tables == "empty_dir" or skipped_runs <= set(rows(report, "run", "status"))


def test_step_count_scales_with_corpus_size():
    schedule = Schedule(epochs=3, learning_rate=1.0, batch_size=16)
    assert [len(schedule.for_rows(n_rows).rates()) for n_rows in (0, 650)] == [24, 123]
