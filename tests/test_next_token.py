"""Tests for table-backed next-token checkpoints against a dense reference model. All models are small and synthetic."""

import json
import os
from collections import Counter
from dataclasses import replace
from functools import partial
from itertools import product
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from holdfast.errors import MissingColumnsError
from holdfast.models.by_run import CheckpointTable
from holdfast.models.checkpoints import CallerCheckpoints
from holdfast.models.next_token import TableCheckpoints
from holdfast.operators.generation import GREEDY, GenerationSettings, generate
from holdfast.operators.scoring import held_out
from holdfast.plans.evaluation import transfer_matrix, validation_losses
from holdfast.plans.inference import generate_decodings
from holdfast.queries import corpus, inputs, learning
from holdfast.session import create_local_df
from holdfast.sources.tables import SCHEMAS, read_table, read_tasks
from holdfast.tasks import QA, TASKS
from tests.fake_models import DenseModel
from tests.odd_tables import tokenizer_file
from tests.support import assert_same_rows, physical_plan, rows

PARENTS = {"base": None, "qa": "base", "stress-a/b": "qa"}
SAMPLING = GenerationSettings(max_new_tokens=1, do_sample=True)


def make_caller_checkpoints(source_tables: dict) -> CallerCheckpoints:
    tables = {
        name: source_tables[name]
        for name in ("subword_tokenizers", "next_token_weights")
    }
    return CallerCheckpoints({run: partial(DenseModel, tables, run) for run in PARENTS})


def with_parent_ratio(metrics: dict, get_metric) -> list[tuple]:
    def compute_ratio(run, dataset):
        parent = metrics.get((PARENTS[run], dataset))
        return (
            get_metric(metrics[run, dataset]) / get_metric(parent)
            if parent and get_metric(parent)
            else None
        )

    return [
        (*key, *values, PARENTS[key[0]], compute_ratio(*key))
        for key, values in metrics.items()
    ]


def test_validation_losses_match_dense_model(spark, odd, odd_dir):
    val_rows = corpus.training_text(spark, odd_dir).where("split = 'val'").collect()
    expected = {}
    for run, task in product(PARENTS, TASKS):
        model, task_texts, metrics = (
            DenseModel(odd, run),
            [row.text for row in val_rows if row.dataset == task.name],
            [],
        )
        for ids in ([*model.tokenizer.encode(text).ids, 1] for text in task_texts):
            for pos in range(1, len(ids)):
                log_probs = model.log_probabilities(ids[:pos])
                metrics.append(
                    (
                        -log_probs[ids[pos]],
                        -np.exp(log_probs) @ log_probs,
                        log_probs.argmax() == ids[pos],
                    )
                )
        expected[run, task.name] = (
            len(task_texts),
            len(metrics),
            *np.mean(metrics, axis=0).tolist(),
        )
    actual = learning.checkpoint_validation_loss(spark, odd_dir).collect()
    assert_same_rows(
        actual, with_parent_ratio(expected, lambda values: values[1] * values[2])
    )


def test_transfer_matrix_matches_dense_model(spark, odd, odd_dir):
    targets_df = corpus.normalize_labels(spark, odd_dir)
    examples_df = corpus.render_prompts(spark, odd_dir).join(
        targets_df, ["dataset", "example_id"]
    )
    test_rows = examples_df.where("split = 'test'").collect()
    expected = {}
    for run, task in product(PARENTS, TASKS):
        model, task_rows = DenseModel(odd, run), [
            row for row in test_rows if row.dataset == task.name
        ]
        predictions = [
            max(task.classes, key=lambda label: model.likelihood(row.prompt, label))
            for row in task_rows
        ]
        n_correct = sum(
            prediction.lower() == row.target.lower()
            for prediction, row in zip(predictions, task_rows)
        )
        expected[run, task.name] = len(task_rows), n_correct, n_correct / len(task_rows)
    actual = learning.task_transfer_matrix(spark, odd_dir).collect()
    assert_same_rows(actual, with_parent_ratio(expected, lambda values: values[2]))


def generate_continuations(spark, merges, weights, contexts, settings) -> list[str]:
    tokenizers_df = create_local_df(
        spark, [("qa", tokenizer_file(merges))], SCHEMAS["subword_tokenizers"]
    )
    weights_df = create_local_df(
        spark, [("qa", *weight) for weight in weights], SCHEMAS["next_token_weights"]
    )
    examples_df = create_local_df(
        spark, list(enumerate(contexts)), "example_id bigint, context string"
    )
    task = replace(QA, template="{context}>", inputs=("context",))
    generated_df = generate(
        examples_df,
        TableCheckpoints(weights_df, tokenizers_df),
        settings=settings,
        task=task,
    )
    return [
        text.partition(">")[2]
        for _, text in rows(generated_df, "example_id", "raw_generation")
    ]


def test_greedy_decoding_depends_on_context_and_stops_at_eos(spark):
    weights = [
        ("last", ">", "y", 300),
        ("last", ">", "n", 250),
        ("seen", "!", "n", 100),
        ("last", "y", "<|end|>", 900),
    ]
    actual = generate_continuations(
        spark,
        [],
        weights,
        ["so it is", "! so it is"],
        replace(GREEDY, max_new_tokens=3),
    )
    assert actual == ["y", "nnn"]


def test_low_ranked_tokens_can_be_sampled_from_large_vocabulary(spark):
    words = [f"{n:05d}" for n in range(40_000)]
    merges = list(
        dict.fromkeys((word[:pos], word[pos]) for pos in range(1, 5) for word in words)
    )
    assert len(json.loads(tokenizer_file(merges))["model"]["vocab"]) > 40_000
    weights = [
        ("bias", "", f"{n:05d}", 2100 if n < 50 else 2000) for n in range(40_000)
    ]
    samples = list(
        map(
            int,
            generate_continuations(
                spark, merges, weights, [""] * 200, replace(SAMPLING, top_p=0.98)
            ),
        )
    )
    assert sum(n >= 50 for n in samples) > 190 and 38_000 < max(samples) < 39_300


@pytest.mark.parametrize(
    "changes, share", [({}, 0.25), ({"temperature": 0.3}, 0.025), ({"top_p": 0.6}, 0)]
)
def test_temperature_and_top_p_control_sampling_distribution(spark, changes, share):
    weights = [("bias", "", "y", 2110), ("bias", "", "n", 2000)]
    token_counts = Counter(
        generate_continuations(
            spark, [], weights, [""] * 800, replace(SAMPLING, **changes)
        )
    )
    assert token_counts["n"] / 800 == pytest.approx(share, abs=4 * (share / 800) ** 0.5)


def test_evaluation_jobs_accept_custom_checkpoints(spark, odd, odd_dir, tmp_path):
    datasets = [
        (task, inputs.source(spark, odd_dir, task))
        for task in read_tasks(spark, odd_dir)
    ]
    for job, table in ((validation_losses, "evaluation"), (transfer_matrix, "scores")):
        custom_rows, default_rows = (
            job(
                datasets,
                models,
                inputs.read_families(spark, odd_dir),
                f"{tmp_path}/{table}",
            )[table].collect()
            for models in (
                make_caller_checkpoints(odd),
                inputs.load_language_models(spark, odd_dir),
            )
        )
        assert_same_rows(custom_rows, default_rows)


def test_generates_for_every_test_prompt_with_custom_or_default_checkpoints(
    spark, odd, odd_dir
):
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("next_token_weights", "subword_tokenizers")
    ]
    default_rows, non_broadcast_rows, custom_rows = (
        rows(
            learning.generate_with_language_model(
                spark, odd_dir, checkpoints=checkpoints
            )
        )
        for checkpoints in (
            None,
            TableCheckpoints(*tables, max_broadcast_bytes=0),
            make_caller_checkpoints(odd),
        )
    )
    assert default_rows == non_broadcast_rows == custom_rows

    test_df = corpus.render_prompts(spark, odd_dir).where(
        "dataset = 'qa' AND split = 'test'"
    )
    prompts = dict(rows(test_df, "example_id", "prompt"))
    models = {run: DenseModel(odd, run) for run in PARENTS}
    assert [row[:2] for row in default_rows] == list(product(PARENTS, prompts))
    for run, example_id, greedy, sampled, raw_generation, _ in default_rows:
        model, prompt_ids = models[run], models[run].encode(prompts[example_id])
        assert greedy == [
            model.log_probabilities(prompt_ids + greedy[:pos]).argmax()
            for pos in range(len(greedy))
        ]
        assert all(
            1 not in ids[:-1] and (ids[-1] == 1 or len(ids) == 16)
            for ids in (greedy, sampled)
        )
        assert raw_generation == prompts[example_id] + model.decode(greedy)
        for pos, token_id in enumerate(sampled):
            weights = np.exp(model.log_probabilities(prompt_ids + sampled[:pos]) / 0.7)
            assert weights[weights > weights[token_id]].sum() < 0.9 * weights.sum()


def test_decodings_are_partitioned_by_run_and_keep_input_columns(
    spark, odd_dir, output
):
    examples_df = inputs.read_questions(spark, odd_dir).drop("final_decision")
    models = inputs.load_language_models(spark, odd_dir)
    decodings = {
        "greedy": GREEDY,
        "sampled": replace(SAMPLING, max_new_tokens=3, seed=7),
    }
    tables = generate_decodings(examples_df, models, output, decodings)
    for name, settings in decodings.items():
        assert tables[name].columns == [
            "run",
            *examples_df.columns,
            "prompt",
            "prediction",
            "raw_generation",
        ]
        assert rows(tables[name]) == rows(
            generate(held_out(examples_df).repartition(3), models, settings=settings)
        )
        assert all(f"/{name}/run=" in file for file in tables[name].inputFiles())
    with pytest.raises(MissingColumnsError, match="context"):
        generate_decodings(examples_df.drop("context"), models, output, decodings)


def test_large_checkpoints_are_loaded_once_per_worker_and_never_shuffled(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": 60})
    weights_df = spark.range(2000).selectExpr(
        "if(id < 500, 'a', 'b/c') AS run", "id AS weight"
    )
    table = CheckpointTable(
        weights_df,
        lambda run_rows: f"{len(run_rows)} {os.getpid()} {uuid4()}",
        max_broadcast_bytes=100,
    )
    requests_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 'a', 'b/c') AS wanted"
    )
    result_df = table.apply(
        requests_df,
        "wanted",
        lambda model, keys: pa.repeat(model, len(keys)),
        ["id"],
        "string",
    )
    plan = physical_plan(result_df)
    assert plan.count("Exchange") == 1 and "weight" not in plan

    actual = rows(result_df.selectExpr("wanted", "spark_partition_id()", "_result"))
    usages = {
        (run, partition_id, *model.split()) for run, partition_id, model in actual
    }
    assert {(run, size) for run, _, size, _, _ in usages} == {
        ("a", "500"),
        ("b/c", "1500"),
    } and len(usages) == 120
    assert len({load_id for *_, load_id in usages}) == len(
        {(run, worker_pid) for run, _, _, worker_pid, _ in usages}
    )
