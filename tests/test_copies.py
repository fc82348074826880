"""Tests for comparing stored files by content. All files are synthetic, and many are deliberately corrupted."""

import random
from collections import defaultdict

import pytest

from holdfast.cli import main
from holdfast.errors import IncompleteFolderError
from holdfast.plans import copies
from holdfast.sources import byte_ranges
from holdfast.sources.outputs import Output
from tests.support import rows, write_files


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 2)


def make_random_files(seed: int, count: int) -> dict[str, str]:
    rng = random.Random(seed)
    names = rng.sample([f"_u{n % 3}/é %{n}.csv" for n in range(count + 10)], count)
    return {
        name: "".join(rng.choices("ab", [4, 1], k=rng.randrange(7))) for name in names
    }


def reference_copy_status(source: str | None, copy: str | None) -> str:
    if source is None or copy is None:
        return "extra" if source is None else "missing"
    if source == copy:
        return "same"
    return (
        "cut_short"
        if source.startswith(copy)
        else "grown" if copy.startswith(source) else "changed"
    )


def test_verify_copy_classifies_each_file_by_content(spark, any_file_system, output):
    folder, root = any_file_system
    source = make_random_files(1, 80) | {
        "swapped": "aabb",
        "pairs": "aaaa",
        "late": "abcde",
        "whole": "abcde",
    }
    copy = make_random_files(2, 80) | {
        "swapped": "bbaa",
        "pairs": "bbbb",
        "late": "abcdx",
        "whole": "abcde",
    }
    write_files(folder / "source", source | {"_SUCCESS": ""})
    write_files(folder / "the copy", copy)
    contents = {
        name: (source.get(name), copy.get(name)) for name in sorted(source | copy)
    }
    sizes = {
        name: [None if text is None else len(text) for text in pair]
        for name, pair in contents.items()
    }
    expected = [
        (name, *sizes[name], reference_copy_status(*pair))
        for name, pair in contents.items()
    ]
    assert (
        rows(
            copies.verify_copy(spark, f"{root}/source", f"{root}/the copy/", output)[
                "files"
            ]
        )
        == expected
    )
    assert len({row[-1] for row in expected}) == 6


def test_strict_verification_reports_file_truncated_at_record_boundary(
    spark, tmp_path, output
):
    source = write_files(tmp_path / "source", {"qa/train.csv": "x\n1\n2\n"})
    copy = write_files(
        tmp_path / "copy", {"qa/train.csv": "x\n1\n2\n", "notes.txt": "extra"}
    )
    main(["verify", source, copy, output, "--strict"], spark)
    write_files(tmp_path / "copy", {"qa/train.csv": "x\n1\n"})
    with pytest.raises(IncompleteFolderError, match=r"qa/train\.csv.*cut_short"):
        copies.verify_copy(spark, source, copy, output, strict=True)
    assert Output(spark, output).current().endswith("v00001")
    single_file_report = copies.verify_copy(
        spark, f"{source}/qa/train.csv", f"{copy}/notes.txt", output
    )["files"]
    assert rows(single_file_report) == [("", 6, 5, "changed")]


def test_identical_files_are_grouped_regardless_of_group_size(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    files = make_random_files(3, 100) | {
        f"runs/{n}/log.csv": "step\n" for n in range(600)
    }
    groups = defaultdict(list)
    for name, text in files.items():
        groups[text].append(name)
    duplicates = copies.find_duplicates(
        spark, write_files(tmp_path / "root", files), output
    )["duplicates"]
    file_stats = [
        (name, len(text), min(groups[text]), len(groups[text]))
        for name, text in files.items()
        if text
    ]
    assert rows(duplicates) == sorted(row for row in file_stats if row[-1] > 1)


def test_file_with_unique_size_is_not_read(
    spark, tmp_path, output, monkeypatch, capsys
):
    read_ranges = byte_ranges.read_ranges
    opened_files = set()

    def spy_read_ranges(manifest, ranges, *args):
        opened_files.update(
            row.file_path.rpartition("/")[2] for row in ranges.collect()
        )
        return read_ranges(manifest, ranges, *args)

    monkeypatch.setattr(byte_ranges, "read_ranges", spy_read_ranges)
    files = {
        "train.csv": "x\n1\n",
        "test.csv": "x\n1\n",
        "val.csv": "x\n2\n",
        "weights": "larger",
    }
    main(["duplicates", write_files(tmp_path / "root", files), output], spark)
    stdout = capsys.readouterr().out
    assert (
        opened_files == set(files) - {"weights"}
        and "train.csv" in stdout
        and "val.csv" not in stdout
    )
