"""Streaming tests that split shuffled input rows across several files and restart each query partway through."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.errors import InputError
from holdfast.operators.generation import GenerationSettings
from holdfast.queries import inputs, streams, streams_sql
from holdfast.sources.incremental import AppendTable, KeyedTable
from holdfast.sources.tables import SCHEMAS, read_tasks
from holdfast.streaming import scoreboard
from holdfast.streaming.answers import AnswerStreamJob, PredictionStreamJob
from holdfast.streaming.corpus import CorpusStreamJob
from holdfast.streaming.monitors import HourlyProgress, LogSnapshots
from holdfast.streaming.runtime import await_streams, read_parquet_stream
from holdfast.streaming.scoreboard import Scoreboard
from tests.fake_models import FAILING_CHECKPOINTS
from tests.odd_tables import arrow_schema
from tests.support import assert_matches_sql, rows

N_FILES = 3


class FileStreamFeeder:
    def __init__(self, spark, folder, name, records):
        self._folder = folder
        self._name = name
        self._table = records
        folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(folder), SCHEMAS[name], files_per_batch=1
        )

    def deliver(self, *file_indices):
        for index in file_indices:
            part = pa.Table.from_pylist(
                self._table[index::N_FILES], arrow_schema(self._name)
            )
            pq.write_table(part, self._folder / f"{index}.parquet")


@pytest.fixture
def inbox(spark, odd, tmp_path):
    return lambda name: FileStreamFeeder(spark, tmp_path / "inbox", name, odd[name])


@pytest.fixture
def run_with_a_crash(inbox, monkeypatch):
    """Return a stream runner that crashes once between a micro-batch's write and its commit, forcing a replay."""

    def run(name, start_stream, table_cls=KeyedTable, method_name="merge"):
        feeder = inbox(name)
        original_write = getattr(table_cls, method_name)
        call_counter = count()

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            if next(call_counter) == 0:
                raise RuntimeError("made-up crash")

        feeder.deliver(0)
        await_streams(start_stream(feeder.stream))
        feeder.deliver(1, 2)
        monkeypatch.setattr(table_cls, method_name, write_then_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            await_streams(start_stream(feeder.stream))
        await_streams(start_stream(feeder.stream))

    return run


def test_corpus_stream_appends_across_restarts(spark, odd, odd_dir, inbox, output):
    feeder = inbox("mixed_examples")
    job = CorpusStreamJob(spark, output)
    for file_indices in ([0], [], [1, 2]):
        feeder.deliver(*file_indices)
        await_streams(job.follow(feeder.stream, read_tasks(spark, odd_dir)))
    assert_matches_sql(job.corpus(), streams_sql.STREAM_BUILD_CORPUS, odd_dir)
    train_val_ids = [
        (row["row_id"],)
        for row in odd["mixed_examples"]
        if row["split"] in ("train", "val")
    ]
    assert not job.quarantine().isEmpty()
    assert sorted(
        rows(job.corpus(), "row_id") + rows(job.quarantine(), "row_id")
    ) == sorted(train_val_ids)


def test_replayed_batch_does_not_regenerate_predictions(
    spark, odd_dir, run_with_a_crash, output, recorder
):
    job = PredictionStreamJob(spark, output)
    checkpoints = recorder.checkpoints(qa=" A")
    run_with_a_crash(
        "qa_examples",
        lambda stream: job.follow(stream, checkpoints, "qa"),
        AppendTable,
        "append",
    )
    gold_ids = rows(inputs.read_gold(spark, odd_dir), "example_id")
    assert rows(job.results.read(), "example_id") == gold_ids
    assert recorder.prompts_seen("qa") == len(gold_ids)


def test_failed_examples_are_retried_on_restart(
    spark, odd_dir, inbox, output, recorder
):
    job = PredictionStreamJob(spark, output)
    feeder = inbox("qa_examples")
    feeder.deliver(0, 1)
    await_streams(job.follow(feeder.stream, FAILING_CHECKPOINTS, "qa"))
    assert job.results.read().isEmpty() and not job.results.failed().isEmpty()
    feeder.deliver(2)
    await_streams(job.follow(feeder.stream, recorder.checkpoints(qa=" A"), "qa"))
    assert rows(job.results.read(), "example_id") == rows(
        inputs.read_gold(spark, odd_dir), "example_id"
    )
    assert job.results.failed().isEmpty()


def test_new_checkpoint_version_regenerates_all_predictions(
    spark, odd_dir, inbox, output, recorder
):
    job = PredictionStreamJob(spark, output)
    feeder = inbox("qa_examples")
    feeder.deliver(0, 1)
    await_streams(job.follow(feeder.stream, recorder.checkpoints(qa=" A"), "qa"))
    previous_results = job.results
    n_previous = recorder.prompts_seen("qa")
    feeder.deliver(2)
    retrained = recorder.checkpoints(qa=" B", versions={"qa": "2"})
    for _ in range(2):
        await_streams(job.follow(feeder.stream, retrained, "qa"))
    gold_ids = rows(inputs.read_gold(spark, odd_dir), "example_id")
    answers = (
        PredictionStreamJob(spark, output)
        .results.read()
        .selectExpr("example_id", "right(raw_generation, 2)")
    )
    assert rows(answers) == [(key, " B") for (key,) in gold_ids]
    assert (
        recorder.prompts_seen("qa") == n_previous + len(gold_ids)
        and previous_results.read().count() == n_previous
    )

    await_streams(
        job.follow(feeder.stream, retrained, "qa", GenerationSettings(max_new_tokens=3))
    )
    assert recorder.prompts_seen("qa") == n_previous + 2 * len(gold_ids)
    with pytest.raises(InputError, match="misspelt"):
        job.follow(feeder.stream, retrained, "misspelt")
    assert rows(job.results.read(), "example_id") == gold_ids


def test_answer_stream_keeps_latest_answer(
    spark, odd, odd_dir, run_with_a_crash, output
):
    job = AnswerStreamJob(spark, output)
    run_with_a_crash("generations", job.follow)
    assert_matches_sql(job.answers.read(), streams_sql.STREAM_EXTRACT_ANSWERS, odd_dir)
    null_key_ids = {
        (row["generation_id"],)
        for row in odd["generations"]
        if row.get("example_id") is None
    }
    assert rows(job.quarantine.read(), "generation_id") == sorted(null_key_ids)


def test_scoreboard_retracts_superseded_answers(
    spark, odd_dir, run_with_a_crash, output
):
    job = Scoreboard(spark, output)
    gold = inputs.read_gold(spark, odd_dir)
    families = inputs.read_families(spark, odd_dir)
    run_with_a_crash("predictions", lambda stream: job.follow(stream, gold, families))
    assert_matches_sql(job.read(), streams_sql.STREAM_RUN_ACCURACY, odd_dir)
    with pytest.raises(InputError, match="another gold set"):
        job.follow(
            inputs.read_predictions(spark, odd_dir),
            gold.where("example_id > 30000"),
            families,
        )


def test_scoreboard_handles_multi_block_gold_set_too_large_to_broadcast(
    spark, odd_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(scoreboard, "MAX_BROADCAST_GOLD_BYTES", 0)
    monkeypatch.setattr(scoreboard, "_BLOCK_SIZE", 4)
    assert_matches_sql(
        streams.stream_run_accuracy(spark, odd_dir),
        streams_sql.STREAM_RUN_ACCURACY,
        odd_dir,
    )


def test_scoreboard_lists_runs_without_gold(spark, no_gold_dir):
    assert_matches_sql(
        streams.stream_run_accuracy(spark, no_gold_dir),
        streams_sql.STREAM_RUN_ACCURACY,
        no_gold_dir,
    )


def test_hourly_progress_handles_late_and_duplicate_rows(
    spark, odd_dir, run_with_a_crash, output
):
    job = HourlyProgress(spark, output)
    run_with_a_crash("predictions", job.follow)
    assert_matches_sql(job.hours.read(), streams_sql.STREAM_HOURLY_PROGRESS, odd_dir)


def test_late_log_row_does_not_overwrite_newer_step(
    spark, odd_dir, run_with_a_crash, output
):
    job = LogSnapshots(spark, output)
    run_with_a_crash("trainer_logs", job.follow)
    assert_matches_sql(job.snapshots.read(), streams_sql.STREAM_LOG_SNAPSHOTS, odd_dir)
