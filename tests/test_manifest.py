"""Tests for file listing and empty-file handling. All files are synthetic, and many are deliberately malformed."""

from pathlib import Path

import pytest

from holdfast.cli import main
from holdfast.errors import IncompleteFolderError, MalformedFileError
from holdfast.plans import corpus, datasets, inference, inventory, scoring, uploads
from holdfast.session import create_local_df
from holdfast.sources import byte_ranges, csv_files, log_files, manifest, results
from holdfast.sources.csv_records import select_columns
from holdfast.sources.outputs import Output
from holdfast.sources.storage import Folder
from holdfast.sources.tables import SCHEMAS
from tests.support import rows, write_files

GOLD = "question,context,final_decision,dataset\nq,c,yes,qa\n"
EDGE_CASE_FILES = {
    "a.csv": "x\n",
    "none.csv": "",
    "_y/.z/_b é%20+*.csv": "x\n1\n",
    "deep/er/than/that": "é",
}
INTERNAL_FILES = [
    "_SUCCESS",
    "t/_COMPLETE-0f",
    "t/.b.csv.crc",
    f"_staging-{'0' * 32}/a.csv",
    "b/_superseded/1/r.csv",
]


def list_file_sizes(spark, root: str, *args) -> dict[str, int]:
    listing = manifest.list_files(spark, [root], *args)
    sizes = dict(
        rows(listing.files.select(manifest.relative_to(Folder(spark, root)), "n_bytes"))
    )
    totals = len(sizes), sum(sizes.values()), max(sizes.values(), default=0)
    assert (listing.n_files, listing.n_bytes, listing.largest) == totals
    return sizes


def test_lists_all_files_except_internal_files(spark, any_file_system):
    folder, root = any_file_system
    write_files(folder, EDGE_CASE_FILES | dict.fromkeys(INTERNAL_FILES, "x"))
    assert list_file_sizes(spark, root) == {
        name: len(text.encode()) for name, text in EDGE_CASE_FILES.items()
    }
    assert list_file_sizes(spark, root, r"/[a-z]+\.csv\z") == {
        "a.csv": 2,
        "none.csv": 0,
    }
    assert manifest.list_files(spark, [f"{root}/_SUCCESS", f"{root}/deep"]).n_files == 2
    assert manifest.list_files(spark, []).files.isEmpty()
    with pytest.raises(FileNotFoundError, match="absent"):
        manifest.list_files(spark, [root, f"{root}/absent"])


def test_wide_directory_tree_is_listed_in_parallel_on_executors(
    spark, tmp_path, monkeypatch
):
    files = {
        f"u{n}/{dataset}/train.csv": "x" * n
        for n in range(60)
        for dataset in ("qa", "stress")
    }
    monkeypatch.setattr(manifest, "FOLDERS_PER_WALK", 2)
    for method_name in ("files", "names", "glob"):
        monkeypatch.delattr(Folder, method_name)
    assert list_file_sizes(spark, write_files(tmp_path, files)) == {
        name: len(text) for name, text in files.items()
    }
    assert len(manifest.list_files(spark, [str(tmp_path)]).files.inputFiles()) > 8


def test_csv_reads_are_consistent_across_file_systems(
    spark, any_file_system, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 8)
    folder, root = any_file_system
    write_files(
        folder,
        {
            "_y/a [1].csv": 'x\n"one\ntwo"\nthree\n',
            "none.csv": "",
            "open.csv": 'x\n1\n"never closed\n',
        },
    )
    csv = csv_files.read_folder(spark, root)
    expected_statuses = [
        ("_y/a [1].csv", "ok", None),
        ("none.csv", "empty", None),
        ("open.csv", "open_quote", 3),
    ]
    assert rows(csv.files, "file_path", "status", "fault_line") == expected_statuses
    assert rows(select_columns(csv, ["x"])) == [(0, "one\ntwo"), (1, "three")]


def test_upload_jobs_report_empty_files(spark, tmp_path, recorder):
    files = {
        "u/qa/test.csv": "",
        "u/qa/train.csv": "",
        "u/qa/val.csv": GOLD,
        "_y/qa/test.csv": 'question\n"open',
    }
    root = write_files(tmp_path / "uploads", files)
    csv = csv_files.read_folder(spark, root)
    statuses = dict(rows(uploads.build_fault_report(csv), "file_path", "status"))
    assert statuses == dict(zip(files, ["empty", "empty", "ok", "open_quote"]))
    with pytest.raises(MalformedFileError, match=r"u/qa/train\.csv.*empty"):
        uploads.build_fault_report(csv, strict=True)

    reasons = [
        ("_y/qa/test.csv", "unclosed quote"),
        ("u/qa/test.csv", "no readable text"),
    ]
    generated = uploads.generate_result_files(
        csv, recorder.checkpoints(qa=" A"), "qa", f"{tmp_path}/results"
    )
    assert rows(generated["rejected"]) == reasons
    imported = datasets.import_folder(spark, root, f"{tmp_path}/imported")
    assert rows(imported["quarantine"], "file_path", "reason") == [
        *reasons,
        ("u/qa/train.csv", "no readable text"),
    ]
    assert ("u", "qa/train.csv", "empty") in rows(
        uploads.mix_dataset_folders(csv, f"{tmp_path}/mixed")["skipped"]
    )


@pytest.mark.parametrize("empty", ["result_b.csv", "result_a.csv/part-1.csv"])
def test_other_readers_raise_error_naming_the_empty_file(
    spark, tmp_path, output, recorder, empty
):
    result_files = {"result_a.csv/part-0.csv": "prediction\nA\n", empty: ""}
    files = {
        f"0101/{results.RESULTS_FOLDER}/{name}": text
        for name, text in result_files.items()
    }
    root = write_files(
        tmp_path / "in",
        files | {"mix/train.csv": GOLD, f"mix/val.csv/{Path(empty).name}": ""},
    )
    families_df = create_local_df(spark, [], SCHEMAS["run_families"])
    for job in (
        lambda: results.read_results(spark, root),
        lambda: scoring.score_result_folder(
            spark, f"{root}/mix/train.csv", root, families_df, output, "0101"
        ),
        lambda: corpus.build_corpus_from_files(spark, root, ["mix"], output),
        lambda: inference.generate_from_file(
            spark, f"{root}/mix/val.csv", recorder.checkpoints(qa=" A"), "qa", output
        ),
        lambda: log_files.read_log_files(spark, f"{root}/0101"),
    ):
        with pytest.raises(MalformedFileError, match=f"{Path(empty).name}.*empty"):
            job()


def test_inventory_reports_missing_empty_and_extra_files(spark, tmp_path, output):
    complete_files = {
        "_u/qa/train.csv": "é\r\n",
        "_u/qa/val.csv/part-0.csv": "ab",
        "_u/qa/val.csv/part-1.csv": "c",
    }
    complete_files |= {
        "_u/qa/val.csv/_SUCCESS": "",
        "_u/qa/test.csv": "x",
        "_u/qa/Test.csv": "x",
        "_u/notes.txt": "x",
    }
    root = write_files(tmp_path / "uploads", complete_files)
    tables = inventory.inventory_dataset_folders(spark, root, output, strict=True)
    expected = zip(
        ["Test.csv", "test.csv", "train.csv", "val.csv"],
        [1, 1, 4, 3],
        ["extra", *["present"] * 3],
    )
    assert rows(tables["inventory"]) == [("_u/qa", *row, True) for row in expected]
    assert rows(tables["set_aside"]) == [("_u/notes.txt",)] and set(
        dict(rows(tables["manifest"]))
    ) == set(complete_files)

    write_files(
        Path(root),
        {
            "v/qa/train.csv": "",
            "v/qa/val.csv/part-0.csv": "ab",
            "v/qa/val.csv/part-1.csv": "",
        },
    )
    with pytest.raises(
        IncompleteFolderError, match=r"v/qa/test\.csv.*missing.*v/qa/train\.csv.*empty"
    ):
        inventory.inventory_dataset_folders(spark, root, output, strict=True)
    assert Output(spark, output).current().endswith("v00001")
    inventory_df = inventory.inventory_dataset_folders(spark, root, output)[
        "inventory"
    ].where("folder = 'v/qa'")
    incomplete_rows = [
        ("test.csv", None, "missing"),
        ("train.csv", 0, "empty"),
        ("val.csv", 2, "empty"),
    ]
    assert rows(inventory_df) == [("v/qa", *row, False) for row in incomplete_rows]


def test_result_inventory_checks_every_run_in_each_date_folder(
    spark, tmp_path, output, capsys
):
    files = {
        results.result_path("0101", "a/b"): "x",
        results.result_path("0101", "qa"): "",
        "0101/scores/x": "",
    }
    root = write_files(
        tmp_path / "results", files | {results.result_path("0102", "qa"): "x"}
    )
    inventory_df = inventory.inventory_result_folders(
        spark, root, output, ["qa", "a/b"]
    )["inventory"]
    assert [row[-2] for row in rows(inventory_df)] == [
        "present",
        "empty",
        "missing",
        "present",
    ]
    with pytest.raises(SystemExit, match="1"):
        main(["inventory", root, output, "--strict", "--runs", "qa"], spark)
    assert "0101/result_from_server/result_qa.csv" in capsys.readouterr().err


def test_store_uploads_preserves_bytes_and_rejects_unsafe_paths(spark, output):
    valid_files = {
        "u/qa/a.csv": "\N{BYTE ORDER MARK}x\r\né",
        "_SUCCESS/_COMPLETE/_temporary": "",
        "u/qa/b.gz": "plain",
    }
    unsafe_paths = [
        "../qa/a.csv",
        "u/qa",
        "u/qa/a/b",
        "u/q a/a.csv",
        "u/qa/.a",
        "u/qa/a\n",
        f"u/qa/{'a' * 201}",
        "/u/a",
    ]
    upload_rows = [
        *valid_files.items(),
        ("v/qa/null.csv", None),
        *[(path, "x") for path in unsafe_paths],
    ]
    root, rejected_df = inventory.store_uploads(
        create_local_df(spark, upload_rows, SCHEMAS["dataset_files"]), output
    )
    stored_files = {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }
    assert stored_files == {path: text.encode() for path, text in valid_files.items()}
    assert rows(rejected_df) == [(path,) for path in sorted(unsafe_paths)]
    inventory_df = inventory.inventory_dataset_folders(
        spark, root, f"{output}-inventory"
    )["inventory"]
    assert rows(inventory_df.where("status = 'empty'"), "folder", "file_name") == [
        ("_SUCCESS/_COMPLETE", "_temporary")
    ]
