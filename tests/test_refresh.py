"""Tests for tracking and refreshing results by checkpoint version. Models are fakes and failures are simulated."""

import json
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from holdfast.cli import main
from holdfast.models.checkpoints import CallerCheckpoints
from holdfast.models.next_token import TableCheckpoints
from holdfast.models.versions import folder_versions
from holdfast.models.vocabularies import load_vocabularies
from holdfast.operators.generation import GenerationSettings
from holdfast.plans.inference import (
    evaluate_checkpoints,
    generate_runs,
    resume_generation,
)
from holdfast.plans.refresh import refresh_results, get_results_table
from holdfast.session import create_local_df
from holdfast.sources import byte_ranges
from holdfast.sources.outputs import Output
from holdfast.sources.tables import SCHEMAS, read_table
from holdfast.tasks import QA
from tests.fake_models import FAILING_CHECKPOINTS, parrot
from tests.support import rows, write_files


def make_questions_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id example_id", "'q' || id question", "'c' context", "'yes' final_decision"
    )


def count_results_by_origin(tables) -> dict[tuple, int]:
    return Counter(
        rows(tables["results"], "run", "origin", "old_prediction", "prediction")
    )


def test_table_version_depends_only_on_content(spark, odd_dir):
    tokens_df = read_table(spark, odd_dir, "model_tokens")
    weights_df, tokenizers_df = (
        read_table(spark, odd_dir, name)
        for name in ("next_token_weights", "subword_tokenizers")
    )

    def get_changed_runs(before, after) -> list[str]:
        return [
            run for run in before.runs if before.versions[run] != after.versions[run]
        ]

    vocabularies = load_vocabularies(tokens_df)
    models = TableCheckpoints(weights_df, tokenizers_df)
    assert not get_changed_runs(
        vocabularies,
        load_vocabularies(tokens_df.repartition(5), max_broadcast_entries=1),
    )
    assert not get_changed_runs(
        models,
        TableCheckpoints(
            weights_df.repartition(5), tokenizers_df, max_broadcast_bytes=0
        ),
    )
    for column in ("token_id", "weight_a", "weight_c"):
        edited_tokens_df = tokens_df.withColumn(
            column, expr(f"if(run = 'qa', {column} ^ 1, {column})")
        )
        assert get_changed_runs(vocabularies, load_vocabularies(edited_tokens_df)) == [
            "qa"
        ]
    assert get_changed_runs(
        models,
        TableCheckpoints(
            weights_df.where("run != 'qa' OR scope != 'seen'"), tokenizers_df
        ),
    ) == ["qa"]
    edited_tokenizers_df = tokenizers_df.withColumn(
        "tokenizer_json", expr("tokenizer_json || if(run = 'qa', ' ', '')")
    )
    assert get_changed_runs(
        models, TableCheckpoints(weights_df, edited_tokenizers_df)
    ) == ["qa"]


def test_folder_version_depends_on_file_names_and_contents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 4)
    folders = {
        "first": {"weights": "aaaabbbb", "config": ""},
        "copy": {"config": "", "weights": "aaaabbbb"},
        "swapped": {"weights": "bbbbaaaa", "config": ""},
        "renamed": {"weights": "aaaabbbb", "other": ""},
    }
    paths = {run: write_files(tmp_path / run, files) for run, files in folders.items()}
    os.utime(tmp_path / "copy/weights", (0, 0))
    versions = folder_versions(spark, paths)
    assert versions["first"] == versions["copy"] and len(set(versions.values())) == 3


def test_refresh_generates_only_stale_or_missing_results(spark, output, recorder):
    def refresh(examples_df, reply=" A", version="1", **options):
        checkpoints = recorder.checkpoints(
            versions={"qa": version}, base=" A", qa=reply
        )
        tables = refresh_results(examples_df, checkpoints, output, **options)
        assert tables["failed"].isEmpty()
        return count_results_by_origin(tables), (
            recorder.prompts_seen("base"),
            recorder.prompts_seen("qa"),
        )

    examples_df = make_questions_df(spark, 4)
    assert refresh(examples_df) == (
        {(run, "generated", None, "A"): 4 for run in ("base", "qa")},
        (4, 4),
    )
    assert refresh(examples_df.repartition(3)) == (
        {(run, "kept", "A", "A"): 4 for run in ("base", "qa")},
        (4, 4),
    )
    assert refresh(examples_df, " B", "2") == (
        {("base", "kept", "A", "A"): 4, ("qa", "generated", "A", "B"): 4},
        (4, 8),
    )

    edited_df = (
        make_questions_df(spark, 5)
        .where("example_id > 0")
        .withColumn("context", expr("if(example_id = 1, 'd', 'c')"))
    )
    counts, calls = refresh(edited_df, " B", "2")
    base_counts = {row[1:3]: count for row, count in counts.items() if row[0] == "base"}
    assert base_counts == {
        ("kept", "A"): 2,
        ("generated", "A"): 1,
        ("generated", None): 1,
    } and calls == (6, 10)
    assert refresh(edited_df, " B", "2", settings=GenerationSettings(max_new_tokens=1))[
        1
    ] == (10, 14)

    row = (
        get_results_table(spark, output)
        .read()
        .where("run = 'qa' AND example_id = 1")
        .first()
    )
    prompt = QA.template.format(question="q1", context="d")
    assert (row.checkpoint, row.prompt_sha256) == (
        "2",
        sha256(prompt.encode()).hexdigest(),
    )
    assert (
        json.loads(row.settings)["max_new_tokens"] == 1
        and row.raw_generation == f"{prompt} B"
    )


def test_interrupted_refresh_keeps_results_readable_and_resumes(
    spark, output, recorder
):
    examples_df = make_questions_df(spark, 200)
    retrained = {"versions": {"qa": "2"}, "qa": " B"}
    refresh_results(examples_df, recorder.checkpoints(qa=" A"), output)
    with pytest.raises(Exception, match="made-up crash"):
        refresh_results(
            examples_df,
            recorder.checkpoints(crash_after=340, calls_per_commit=50, **retrained),
            output,
        )
    partial_counts = Counter(
        rows(get_results_table(spark, output).read(), "checkpoint", "prediction")
    )
    assert (
        set(partial_counts) == {("1", "A"), ("2", "B")}
        and partial_counts.total() == 200
    )

    n_prompts_before = recorder.prompts_seen("qa")
    tables = refresh_results(examples_df, recorder.checkpoints(**retrained), output)
    assert count_results_by_origin(tables) == {("qa", "generated", "A", "B"): 200}
    assert recorder.prompts_seen("qa") - n_prompts_before == partial_counts["1", "A"]


def test_failed_model_call_does_not_return_stale_prediction(spark, output, recorder):
    examples_df = make_questions_df(spark, 3)
    refresh_results(
        examples_df, recorder.checkpoints(versions={"qa": "earlier"}, qa=" A"), output
    )
    tables = refresh_results(examples_df, FAILING_CHECKPOINTS, output)
    assert tables["results"].isEmpty() and rows(tables["failed"]) == [
        ("qa", key) for key in range(3)
    ]
    tables = refresh_results(examples_df, recorder.checkpoints(qa=" B"), output)
    assert count_results_by_origin(tables) == {("qa", "generated", "A", "B"): 3}


def test_evaluation_never_scores_predictions_from_stale_checkpoints(
    spark, output, recorder
):
    families_df = create_local_df(spark, [], SCHEMAS["run_families"])

    def count_correct(checkpoints) -> dict[str, int]:
        tables = evaluate_checkpoints(
            make_questions_df(spark, 4), checkpoints, families_df, output, "0101"
        )
        return dict(rows(tables["scores"], "run", "n_correct"))

    assert count_correct(recorder.checkpoints(base=" A", qa=" A")) == {
        "base": 4,
        "qa": 4,
    }
    assert count_correct(
        recorder.checkpoints(versions={"qa": "2"}, base=" A", qa=" B")
    ) == {"base": 4, "qa": 0}
    next(
        Path(output).glob("0101/result_from_server/result_base.csv/part-*")
    ).write_text("")
    assert count_correct(recorder.checkpoints(base=" A")) == {"base": 4}
    assert (recorder.prompts_seen("base"), recorder.prompts_seen("qa")) == (4, 8)
    assert count_correct(CallerCheckpoints({"qa": lambda: parrot("A")})) == {"qa": 4}
    assert count_correct(CallerCheckpoints({"qa": lambda: parrot("C")})) == {"qa": 0}


def test_resume_discards_results_from_stale_checkpoints(spark, output, recorder):
    empty_generations_df = create_local_df(spark, [], SCHEMAS["generations"])
    for reply in "AB":
        checkpoints = recorder.checkpoints(versions={"qa": reply}, qa=f" {reply}")
        results_df = resume_generation(
            make_questions_df(spark, 2), empty_generations_df, checkpoints, output
        )["results"]
        assert rows(results_df, "prediction") == [(reply,)] * 2


def test_run_output_records_checkpoint_version(spark, output, recorder):
    generate_runs(
        make_questions_df(spark, 2),
        recorder.checkpoints(versions={"qa": "7"}, qa=" A"),
        output,
    )
    assert [
        metadata["checkpoint"]
        for _, metadata in Output(spark, f"{output}/qa").versions()
    ] == ["7"]


def test_cli_detects_updated_weights_in_existing_folder(spark, tmp_path, output):
    def refresh(reply: str) -> list[tuple]:
        root = write_files(
            tmp_path, {"test.csv": "question,context\nq,c\n", "qa/reply": reply}
        )
        model_args = (
            f"--loader tests.fake_models:saved_parrot --checkpoints qa={root}/qa"
        )
        main(["refresh", f"{root}/test.csv", output, *model_args.split()], spark)
        return rows(get_results_table(spark, output).read(), "attempt", "prediction")

    assert [refresh(reply) for reply in "AAB"] == [[(1, "A")], [(1, "A")], [(3, "B")]]
