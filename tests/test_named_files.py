"""Tests for writing files with custom names from Spark tasks. All task failures are simulated."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

from holdfast.session import create_local_df
from holdfast.sources import csv_files, named_files
from holdfast.sources.named_files import write_files
from holdfast.sources.storage import Folder
from tests.odd_tables import TEXTS
from tests.support import read_csv_parts, rows


def read_folder_contents(folder: Path) -> dict[str, str]:
    """Map relative paths under ``folder`` to their contents, skipping checksum files. Empty folders map to None."""
    paths = [
        path
        for path in folder.rglob("*")
        if path.suffix != ".crc" and not any(path.glob("*"))
    ]
    return {
        str(path.relative_to(folder)): (
            path.read_bytes().decode() if path.is_file() else None
        )
        for path in paths
    }


def make_numbered_lines_df(spark, n_files: int):
    lines_df = spark.range(7 * n_files).selectExpr(
        f"id % {n_files} AS file", "id", "concat('é', id) AS line"
    )
    return lines_df.repartition(4, "file").sortWithinPartitions("file", "id")


def test_writes_lines_to_each_file_in_order(spark, any_file_system, as_on_a_cluster):
    folder, root = any_file_system
    write_files(
        make_numbered_lines_df(spark, 5), ["file"], root, "{0}/{0}.txt".format, "top\n"
    )
    lines = {n: "".join(f"é{line}\n" for line in range(n, 35, 5)) for n in range(5)}
    assert read_folder_contents(folder) == {
        f"{n}/{n}.txt": f"top\n{text}" for n, text in lines.items()
    }


def test_driver_file_system_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch
):
    calls, original_open = [], Folder._open
    monkeypatch.setattr(
        Folder, "_open", lambda folder: calls.append(folder) or original_open(folder)
    )
    write_files(make_numbered_lines_df(spark, 1), ["file"], f"{tmp_path}/one", str)
    n_single_file_calls = len(calls)
    write_files(make_numbered_lines_df(spark, 500), ["file"], f"{tmp_path}/many", str)
    assert (
        len(calls) == 2 * n_single_file_calls
        and len(read_folder_contents(tmp_path / "many")) == 500
    )


@pytest.mark.parametrize(
    "name, in_pieces, refusal",
    [
        ("mine/t", False, "mine/t"),
        ("mine/t/piece", True, "mine/t"),
        ("../a", False, "below"),
        ("a//b", False, "below"),
    ],
)
def test_rejects_existing_paths_and_paths_outside_root(
    spark, any_file_system, name, in_pieces, refusal
):
    def write(*paths: str) -> None:
        lines_df = create_local_df(
            spark, [(path, "x") for path in paths], "path string, line string"
        )
        write_files(lines_df, ["path"], root, str, in_pieces=in_pieces)

    folder, root = any_file_system
    (folder / "mine/t").mkdir(parents=True)
    with pytest.raises(Exception, match=refusal):
        write("mine/new/a", name)
    assert read_folder_contents(folder) == {"mine/t": None}
    write("mine/new/a")
    assert read_folder_contents(folder) == {"mine/t": None, "mine/new/a": "x\n"}


@pytest.fixture
def attempt(tmp_path, monkeypatch):
    """Return a writer and a function that runs a single task attempt for it in the current process."""
    writer = named_files._Writer(
        f"file:{tmp_path}",
        "_staging-0",
        frozenset({"a", "older"}),
        str,
        "",
        "\n",
        False,
    )

    def run_attempt(
        partition_id: int, files: dict[str, str], crash: bool = False
    ) -> None:
        def generate_batches():
            yield pa.record_batch({"path": list(files), "line": list(files.values())})
            if crash:
                raise RuntimeError("made-up crash")

        monkeypatch.setattr(
            TaskContext,
            "get",
            lambda: SimpleNamespace(partitionId=lambda: partition_id),
        )
        writer.write(generate_batches())

    return writer, run_attempt


def test_task_retry_does_not_duplicate_output(tmp_path, attempt):
    writer, run_attempt = attempt
    with pytest.raises(RuntimeError, match="made-up crash"):
        run_attempt(0, {"a": "half", "b": "half"}, crash=True)
    assert [path.name for path in tmp_path.iterdir()] == ["_staging-0"]
    run_attempt(0, {"a": "first", "b": "first", "only in the first": "first"})
    run_attempt(1, {"c": "other task"})
    run_attempt(0, {"a": "again", "b": "again"})
    writer.commit([])
    assert read_folder_contents(tmp_path) == {
        "a": "again\n",
        "b": "again\n",
        "c": "other task\n",
    }


def test_abort_rolls_back_only_files_published_by_the_job(tmp_path, attempt):
    writer, run_attempt = attempt
    run_attempt(0, {"new/deep/a": "x", "shared/b": "x"})
    (tmp_path / "older").mkdir()
    run_attempt(1, {"c": "x", "older/d": "x"})
    (tmp_path / "shared/foreign").write_text("not ours")
    writer.abort([])
    assert read_folder_contents(tmp_path) == {
        "shared/foreign": "not ours",
        "older": None,
    }


def test_non_contiguous_lines_for_a_file_fail_the_job(spark, tmp_path):
    lines_df = create_local_df(
        spark, [("a", "1"), ("b", "2"), ("a", "3")], "path string, line string"
    )
    with pytest.raises(Exception, match="do not follow each other"):
        write_files(lines_df, ["path"], str(tmp_path), str)
    assert read_folder_contents(tmp_path) == {}


def test_csv_part_files_preserve_values_and_row_order(
    spark, any_file_system, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 5)
    (folder, root), texts = any_file_system, [*TEXTS, '\0"\\', "#", "\r"]
    records = [(name, key, text) for name in "ab" for key, text in enumerate(texts)]
    df = create_local_df(spark, records, 'name string, key int, `a "b".c` string')
    csv_files.write_csv_tables(
        df.repartitionByRange(3, "key").sortWithinPartitions("name", "key"),
        ["name"],
        root,
        str,
    )
    for name in "ab":
        assert len(list((folder / name).glob("part-*.csv"))) > 3
        assert [row['a "b".c'] for row in read_csv_parts(folder / name)] == [
            text or "" for text in texts
        ]
        round_trip_df = csv_files.read_back(
            spark, f"{root}/{name}", df.drop("name").schema
        )
        assert rows(round_trip_df) == [
            (key, text or None) for key, text in enumerate(texts)
        ]
