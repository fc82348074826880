import json
from pathlib import Path

from holdfast.operators import logs, states
from holdfast.plans.logs import publish_run_folders, report_run_folders, tidy_states
from holdfast.session import create_local_df
from holdfast.sources import csv_files, log_files
from holdfast.sources.outputs import Output
from holdfast.sources.tables import SCHEMAS, read_table
from tests.odd_tables import INF, NAN
from tests.support import assert_same_rows, read_csv_parts, rows, write_files

HISTORY = [
    {"step": 400, "loss": 0.3291, "entropy": 0.4},
    {
        "step": 400,
        "eval_loss": 3.25617,
        "eval_mean_token_accuracy": 0.52671,
        "eval_entropy": 1.16304,
    },
    {"step": 440, "loss": 0.3504, "mean_token_accuracy": 0.90541, "entropy": 0.45049},
    {"step": 444, "train_runtime": 12.5},
]


def make_state_json(history):
    return json.dumps(
        {
            "global_step": 444,
            "num_train_epochs": 3,
            "train_batch_size": 8,
            "log_history": history,
        }
    )


def test_run_report_uses_latest_valid_trainer_state(spark, tmp_path, output):
    # The truncated trainer state is synthetic test data.
    files = {
        "second/checkpoint-90/trainer_state.json": make_state_json(HISTORY[:1]),
        "second/checkpoint-444/trainer_state.json": make_state_json(HISTORY),
        "second/trainer_state.json": make_state_json(HISTORY)[:-1],
        "first/trainer_state.json": make_state_json(HISTORY[:1]),
        "first/config.json": "{}",
        "idle/trainer_state.json": make_state_json([]),
    }
    outputs = report_run_folders(spark, write_files(tmp_path / "runs", files), output)
    settings = (3, 444, 8, None, None)
    assert rows(outputs["report"]) == [
        ("first", *settings, 400, 0.3291, None, 0.4, *[None] * 4),
        ("idle", *settings, *[None] * 8),
        ("second", *settings, 440, 0.3504, 0.9054, 0.4505, 400, 3.2562, 0.5267, 1.163),
    ]
    assert rows(outputs["quarantine"], "run", "state_json") == [
        ("second", files["second/trainer_state.json"])
    ]
    fields = dict(rows(outputs["fields"], "run", "fields"))
    assert fields["first"] == ["entropy", "loss", "step"] and fields["idle"] == []
    assert "train_runtime" in fields["second"]

    root = Output(spark, output).current()
    log_paths = {
        run: Path(root, location)
        for run, location in rows(outputs["fields"], "run", "location")
        if location
    }
    assert set(log_paths) == {"first", "second"} and log_paths["first"].match(
        "first/trainer_logs_tidy.csv"
    )
    assert read_csv_parts(log_paths["first"]) == [
        {"entropy": "0.4", "loss": "0.3291", "step": "400"}
    ]
    assert [row["train_runtime"] for row in read_csv_parts(log_paths["second"])] == [
        "",
        "",
        "",
        "12.5",
    ]


def test_quarantines_state_json_with_trailing_content(spark, output):
    # Synthetic, deliberately malformed trainer states.
    malformed = [
        make_state_json([]) + suffix
        for suffix in (',"x":1', ",{}", "}", "]", ',"complete":true}', " {}")
    ]
    state_rows = [
        (index, "run", text)
        for index, text in enumerate([f" {make_state_json(HISTORY)}\n", *malformed])
    ]
    outputs = tidy_states(
        create_local_df(spark, state_rows, SCHEMAS["trainer_states"]), output
    )
    assert outputs["log"].count() == len(HISTORY) and outputs[
        "quarantine"
    ].count() == len(malformed)


def test_publishes_numeric_fields_to_one_folder_per_run(
    spark, as_on_a_cluster, output, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 4)
    edge_cases = [
        {"note": "12", "z": 1, "b": None, "flag": True},
        {},
        {"b": INF, 'a,"': 1e-7, "z": [1]},
        7,
        {"z": -2.5},
    ]
    histories = {
        "../odd": edge_cases,
        "single": [{"loss": NAN}, {"text": 'a": 1'}, {"loss": 0.1}],
        "wordy": [{"a": "b"}],
    }
    state_rows = [
        (index, run, make_state_json(history))
        for index, (run, history) in enumerate(histories.items())
    ]
    cells = publish_run_folders(
        create_local_df(spark, state_rows, SCHEMAS["trainer_states"]), output
    )["cells"]
    edge_case_cells = [
        (0, 0, "z", 1.0),
        (2, 1, 'a,"', 1e-7),
        (2, 2, "b", INF),
        (4, 0, "z", -2.5),
    ]
    single_field_cells = [("single", 0, 0, "loss", NAN), ("single", 2, 0, "loss", 0.1)]
    assert_same_rows(
        cells.collect(),
        [*[("../odd", *cell) for cell in edge_case_cells], *single_field_cells],
    )
    root = Path(Output(spark, output).current())
    assert sorted(path.name for path in root.glob("[!._]*")) == ["%2E.%2Fodd", "single"]
    assert (root / "%2E.%2Fodd/available_columns.txt").read_text() == 'z\na,"\nb\n'
    assert [
        row["loss"] != ""
        for row in read_csv_parts(root / "single/trainer_logs_tidy.csv")
    ] == [True, False, True]


def test_type_mismatch_nulls_only_invalid_value(spark, output):
    state_rows = [
        (1, "odd", make_state_json([7, {"step": 20.0, "loss": "high", "entropy": 1}]))
    ]
    log = tidy_states(
        create_local_df(spark, state_rows, SCHEMAS["trainer_states"]), output
    )["log"]
    assert rows(log, "entry_no", "step", "loss", "entropy") == [
        (0, None, None, None),
        (1, 20, None, 1.0),
    ]


def test_long_history_is_split_across_partitions(spark, as_on_a_cluster):
    steps = range(states.LONG_HISTORY_THRESHOLD + 1)
    states_df = create_local_df(
        spark,
        [(1, "long", make_state_json([{"step": step} for step in steps]))],
        SCHEMAS["trainer_states"],
    )
    log = states.tidy_log(states.SavedStates.from_texts(states_df).entries())
    assert rows(log, "entry_no", "step") == list(zip(steps, steps))
    assert log.selectExpr("spark_partition_id()").distinct().count() > 4


def test_log_files_round_trip_with_per_run_columns(
    spark, odd_dir, as_on_a_cluster, output, monkeypatch
):
    monkeypatch.setattr(log_files, "ROWS_PER_FILE", 20)
    logs_df = read_table(spark, odd_dir, "trainer_logs").distinct()
    entries = log_files.log_cells(logs_df)
    log_files.write_log_files(entries, log_files.fields_by_run(entries), output)
    assert_same_rows(
        log_files.read_log_files(spark, output).collect(), logs_df.collect()
    )
    headers = {row["run"]: list(row) for row in read_csv_parts(output)}
    assert headers["flat"] == ["log_id", "run", "loss", "step"] and headers[
        "silent"
    ] == ["log_id", "run"]


def test_infers_run_from_folder_name_for_external_logs(spark, tmp_path):
    files = {
        "first/log.csv": "loss,step,note\r\n0.5,20.0,x\r\ninf,40,y\r\n",
        "first/report.md": "# not a log\ntext\n",
        "second run/log.csv": "step,eval_loss,loss\n20,,2.5\n20,3.0,\n20,,1e-05\n",
    }
    snapshots = logs.get_final_snapshots(
        log_files.read_log_files(spark, write_files(tmp_path, files))
    )
    expected = [("first", 40, INF, None), ("second run", 20, 1e-05, 3.0)]
    assert rows(snapshots, "run", "train_step", "loss", "eval_loss") == expected
