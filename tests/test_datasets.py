from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from holdfast.errors import InputError, MissingColumnsError
from holdfast.operators import mixing
from holdfast.plans import datasets as plans
from holdfast.queries import datasets, inputs, steps
from holdfast.session import create_local_df
from holdfast.sources.datasets import read_back_dataset, read_dataset
from holdfast.sources.outputs import Output
from holdfast.sources.tables import read_table
from holdfast.tasks import QA, STRESS
from tests.support import assert_same_rows, read_csv_parts, rows, write_files

FIELDS = [*STRESS.columns, *QA.columns]
ALL_TABLES = pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])


def source_rows(spark, data_dir, name):
    df = read_table(spark, data_dir, inputs.SOURCE_TABLES[name]).orderBy("example_id")
    return [row.asDict() | {"dataset": name} for row in df.collect()]


@ALL_TABLES
def test_splits_contain_each_row_once_in_exact_ratios(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = datasets.split_datasets(spark, data_dir).collect()
    for task in (QA, STRESS):
        source, task_rows = source_rows(spark, data_dir, task.name), [
            row for row in result if row.dataset == task.name
        ]
        labels = [(row["example_id"], row[task.label_column] or None) for row in source]
        assert_same_rows([row[1:3] for row in task_rows], labels)
        train_end = 65 * len(source) // 100
        test_end = 90 * len(source) // 100
        assert Counter(row.new_split for row in task_rows) == Counter(
            train=train_end, test=test_end - train_end, val=len(source) - test_end
        )
    qa_splits = [
        (row.example_id, row.new_split) for row in result if row.dataset == "qa"
    ]
    assert_same_rows(
        qa_splits, rows(steps.ratio_split(spark, data_dir), "example_id", "new_split")
    )


def test_rerun_replaces_split_files(spark, odd_dir, output):
    posts = read_table(spark, odd_dir, "stress_posts")
    plans.split_datasets({"stress": posts}, output)
    plans.split_datasets({"stress": posts}, output, {"train": 4, "test": 1}, seed=1)
    written = read_dataset(spark, output, "stress", posts.schema)
    assert rows(written.groupBy("split").count()) == [("test", 10), ("train", 40)]
    assert (
        list(read_csv_parts(f"{Output(spark, output).current()}/stress/test.csv")[0])
        == posts.columns
    )


def test_unknown_dataset_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="strss"):
        read_dataset(
            spark,
            write_files(tmp_path, {"stress/train.csv": "text\n"}),
            "strss",
            "text string",
        )


def test_retagging_changes_only_dataset_column(spark, odd_dir, tmp_path):
    first = plans.tag_and_rewrite(
        {"old": read_table(spark, odd_dir, "qa_examples")}, f"{tmp_path}/first"
    )
    second = plans.tag_and_rewrite({"new": first["examples"]}, f"{tmp_path}/second")
    assert rows(second["examples"]) == rows(
        first["examples"].withColumn("dataset", lit("new"))
    )
    assert sum(row.share for row in second["shares"].collect()) == pytest.approx(1)


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    root = write_files(tmp_path / "data sets", {"qa/train.csv": "question\nq\n"})
    examples = read_back_dataset(spark, root, "qa", "question string")
    for output in (root, f"file:{root}/qa/", f"{root}/qa/../qa/train.csv"):
        with pytest.raises(InputError, match="also an input"):
            plans.tag_and_rewrite({"qa": examples}, output)
    assert rows(
        plans.tag_and_rewrite({"qa": examples}, f"{root}-tagged")["examples"]
    ) == [("q", "train", "qa")]


@ALL_TABLES
def test_variant_appends_replay_rows_after_base_rows_only_in_train(
    spark, request, as_on_a_cluster, tables
):
    data_dir = request.getfixturevalue(tables)
    candidates = [
        row for row in source_rows(spark, data_dir, "qa") if row["split"] == "train"
    ]
    sampled_ids = {
        row.example_id for row in steps.replay_sample(spark, data_dir).collect()
    }
    replayed = [row for row in candidates if row["example_id"] in sampled_ids]
    assert len(replayed) == len(sampled_ids) == 15 * len(candidates) // 100

    expected, split_counts = [], Counter()
    for row in source_rows(spark, data_dir, "stress") + replayed:
        values = [row.get(name) or None for name in FIELDS]
        expected.append(
            (
                row["split"],
                split_counts[row["split"]],
                row["dataset"],
                row["example_id"],
                *values,
            )
        )
        split_counts[row["split"]] += 1
    assert_same_rows(
        datasets.publish_replay_variant(spark, data_dir).collect(), expected
    )
    assert_same_rows(
        steps.variant_sink(spark, data_dir).collect(),
        [(row[0], *row[2:]) for row in expected],
    )
    assert_same_rows(
        rows(steps.replay_mix(spark, data_dir), "dataset", "example_id"),
        [row[2:4] for row in expected],
    )


def test_sweep_writes_nested_variants_and_reports_sizes(spark, sample_dir, output):
    base = inputs.source(spark, sample_dir, STRESS)
    replay_source = inputs.source(spark, sample_dir, QA)
    n_base = mixing.filter_training_rows(base).count()
    n_candidates = mixing.filter_training_rows(replay_source).count()
    outputs = plans.sweep_replay_shares(base, replay_source, output, "stress")
    sizes = {
        row.variant: (row.n_before, row.n_after) for row in outputs["sizes"].collect()
    }
    samples = rows(datasets.replay_fraction_sweep(spark, sample_dir))
    assert len(samples) == n_candidates
    for percent in plans.SWEEP_PERCENTS:
        variant = Path(Output(spark, output).current()) / f"stress-replay{percent}"
        train = read_csv_parts(variant / "train.csv")
        assert (
            sizes[variant.name]
            == (n_base, len(train))
            == (n_base, n_base + percent * n_candidates // 100)
        )
        sampled_ids = [
            (example_id,)
            for example_id, min_percent in samples
            if min_percent and min_percent <= percent
        ]
        assert sampled_ids == [(int(row["example_id"]),) for row in train[n_base:]]
        assert sampled_ids == rows(
            mixing.sample_replay_rows(replay_source, percent), "example_id"
        )
        holdout_rows = [
            row
            for name in ("val.csv", "test.csv")
            for row in read_csv_parts(variant / name)
        ]
        assert {(row["dataset"], *row) for row in holdout_rows} == {
            ("stress", *base.columns)
        }


def test_mixing_preserves_integer_labels(spark, odd_dir):
    schema = "example_id bigint, split string, subreddit string, text string, label int"
    base = mixing.prepare_dataset(
        create_local_df(spark, [(1, "train", "board", "post", 1)], schema), STRESS
    )
    mixed = mixing.build_replay_mix(base, inputs.source(spark, odd_dir, QA))
    assert rows(mixed.where("NOT replayed"), "label", "question") == [("1", None)]
    with pytest.raises(MissingColumnsError, match="subreddit"):
        mixing.prepare_dataset(base.drop("subreddit"), STRESS)
