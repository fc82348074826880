from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.errors import InputError, MissingColumnsError, UnknownTaskError
from holdfast.operators import routing
from holdfast.plans import corpus as plans
from holdfast.queries import corpus, datasets, inputs, steps
from holdfast.session import create_local_df
from holdfast.sources.outputs import Output
from holdfast.sources.tables import read_table
from holdfast.tasks import QA, STRESS, TASKS, Task
from tests.support import rows, write_files

STRESS_ONLY = "dataset,subreddit,text,label\n STRESS,board,post,1\n"


def test_builds_corpus_from_csv_folders(spark, tmp_path, output):
    files = {
        "stress-replay/train.csv": (
            'label,text,subreddit,dataset,question,context,final_decision\n0.0,"two\nlines",b,stress,,,\n,,,qa,q,NA,c\n'
        ),
        "stress-replay/val.csv": STRESS_ONLY,
        "stress-draft/train.csv": STRESS_ONLY,
        "stress-draft/val.csv": STRESS_ONLY + "Trivia,,,\n,,,\n",
    }
    root = write_files(tmp_path, files)
    outputs = plans.build_corpus_from_files(
        spark, root, ["stress-replay", "stress-draft"], output
    )
    assert rows(outputs["corpus"]) == [
        (
            "stress-replay",
            "train",
            0,
            STRESS.template.format(subreddit="b", text="two\nlines") + " No Stress",
        ),
        (
            "stress-replay",
            "train",
            1,
            QA.template.format(question="q", context="NA") + " Maybe",
        ),
        (
            "stress-replay",
            "validation",
            0,
            STRESS.template.format(subreddit="board", text="post") + " Stress",
        ),
    ]
    assert rows(outputs["rejected"], "folder", "task") == [
        ("stress-draft", ""),
        ("stress-draft", "trivia"),
    ]


@pytest.mark.parametrize(
    ("val", "missing"),
    [("text\npost\n", "dataset"), (STRESS_ONLY + "qa,,,\n", "question")],
)
def test_rejects_file_missing_columns_required_by_its_tasks(
    spark, tmp_path, output, val, missing
):
    train = "dataset,question,context,final_decision\nqa,q,c,yes\n"
    root = write_files(tmp_path, {"mix/train.csv": train, "mix/val.csv": val})
    with pytest.raises(MissingColumnsError, match=missing):
        plans.build_corpus_from_files(spark, root, ["mix"], output)
    assert not Path(output).exists()


def test_custom_task_requires_only_task_definition(spark, output):
    mood = Task(
        "mood",
        "Note: {note}\nAnswer:\n",
        ("note",),
        "feeling",
        {"Up": ("+",), "Down": ("-",)},
    )
    schema = "row_id bigint, folder string, split string, dataset string, note string, feeling string"
    mixed = create_local_df(spark, [(9, "mood", "train", "Mood", "sunny", "+")], schema)
    assert rows(
        plans.build_corpus(mixed, output, [*TASKS, mood])["corpus"], "text"
    ) == [("Note: sunny\nAnswer:\n Up",)]
    routed = routing.route(mixed, [*TASKS, mood])
    assert rows(routed, "first_input", "second_input", "raw_label") == [
        ("sunny", None, "+")
    ]
    with pytest.raises(UnknownTaskError, match="mood"):
        plans.build_corpus(mixed, output, strict=True)


def test_routed_files_are_in_input_order(spark, sample_dir, as_on_a_cluster, output):
    plans.route_rows(read_table(spark, sample_dir, "mixed_examples"), output)
    split_dirs = list(Path(Output(spark, output).current()).glob("routed/*/*"))
    assert split_dirs
    for path in split_dirs:
        row_numbers = [
            n
            for file in sorted(path.glob("part-*"))
            for n in pq.read_table(file)["row_no"].to_pylist()
        ]
        assert row_numbers == list(range(len(row_numbers)))


def test_restore_order_returns_rendered_rows_in_input_order(
    spark, odd_dir, as_on_a_cluster
):
    sort_keys = [
        (row.folder, row.split, row.row_id)
        for row in steps.restore_order(spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_replay_corpus_matches_variant_training_text(spark, request, tables):
    folder = request.getfixturevalue(tables)
    variant = routing.select_trainer_splits(
        datasets.publish_replay_variant(spark, folder)
    ).drop("text")
    expected = variant.join(
        corpus.training_text(spark, folder).drop("split"), ["dataset", "example_id"]
    )
    result = corpus.replay_variant_to_corpus(spark, folder)
    assert rows(result) == rows(expected, *result.columns)


def test_variant_is_reused_only_if_complete_and_up_to_date(spark, odd_dir, output):
    posts = read_table(spark, odd_dir, "stress_posts")
    questions = read_table(spark, odd_dir, "qa_examples")

    def build(base_df, **settings):
        corpus_df = plans.replay_variant_to_corpus(
            base_df, questions, output, STRESS, QA, **settings
        )["corpus"]
        return Path(Output(spark, f"{output}/variant").current()).name, rows(corpus_df)

    # Simulate partial output left by an interrupted write.
    write_files(
        Path(output),
        {"variant/v00001/stress-replay/train.csv/part-0.csv": "example_id\n1\n"},
    )
    version, corpus_rows = build(posts)
    assert version == "v00002"
    assert build(posts.repartition(3)) == (version, corpus_rows)
    assert build(posts, percent=50)[0] == "v00003"
    assert build(posts.where("example_id > 0"), percent=50)[0] == "v00004"


def test_tokens_are_written_for_ready_folders_only(spark, odd_dir, output):
    mixed = read_table(spark, odd_dir, "mixed_examples")
    families = inputs.read_families(spark, odd_dir)
    args = mixed, families, inputs.read_vocabularies(spark, odd_dir), output
    outputs = plans.prepare_finetune_inputs(
        *args, folders=["stress", "stress-bad", "base", "lost"], max_length=4
    )
    statuses = {
        "stress": "ready",
        "stress-bad": "unknown_task",
        "base": "no_parent",
        "lost": "no_checkpoint",
    }
    assert dict(rows(outputs["summary"], "folder", "status")) == statuses
    assert rows(outputs["tokens"].select("folder", "attention_mask").distinct()) == [
        ("stress", [1, 1, 1, 1])
    ]
    with pytest.raises(InputError, match="no_checkpoint"):
        plans.prepare_finetune_inputs(*args, folders=["stress", "lost"], strict=True)
