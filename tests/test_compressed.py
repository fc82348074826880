"""Tests for compressed CSV files. All files are synthetic, and some are deliberately corrupted."""

import bz2
import gzip
import lzma
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.errors import MalformedFileError
from holdfast.plans import uploads
from holdfast.sources import byte_ranges, compressed, csv_files
from holdfast.sources.csv_records import cells_of
from holdfast.sources.datasets import read_dataset, read_dataset_as_text
from holdfast.sources.log_files import TIDY_LOG, read_log_files
from holdfast.sources.results import read_results
from tests.support import rows

COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zst": partial(pa.compress, codec="zstd", asbytes=True),
}
TEXTS = [f"é {n}\r\nsecond line" for n in range(3000)]
TABLE = (
    "n,text\n" + "".join(f'{n},"{text}"\n' for n, text in enumerate(TEXTS))
).encode()


def test_files_are_validated_after_decompression_or_reported_as_corrupt(
    spark, tmp_path
):
    cases = {"plain.csv": (TABLE, "ok", len(TEXTS), None)}
    for extension, compress in COMPRESSORS.items():
        compressed_bytes = compress(TABLE)
        cases |= {
            f"whole.csv.{extension}": (compressed_bytes, "ok", len(TEXTS), None),
            f"appended.csv.{extension}": (
                compress(TABLE[:1001]) + compress(TABLE[1001:]),
                "ok",
                len(TEXTS),
                None,
            ),
            f"wide.csv.{extension}": (compress(b"x\n1\n2,3\n"), "wide_record", 1, 3),
            f"no text.csv.{extension}": (compress(b""), "empty", 0, None),
            f"no bytes.csv.{extension}": (b"", "empty", 0, None),
            f"cut off.csv.{extension}": (
                compressed_bytes[:-3],
                "bad_compression",
                0,
                None,
            ),
            f"misnamed.csv.{extension}": (TABLE, "bad_compression", 0, None),
        }
    for name, (data, *_) in cases.items():
        (tmp_path / name).write_bytes(data)
    csv = csv_files.read_folder(spark, str(tmp_path))
    report = rows(
        uploads.build_fault_report(csv),
        "file_path",
        "status",
        "n_records",
        "fault_line",
    )
    assert report == sorted((name, *expected) for name, (_, *expected) in cases.items())
    valid_files = sorted(
        name for name, (_, status, *_) in cases.items() if status == "ok"
    )
    records = rows(
        csv.records().select("file_path", "row_no", cells_of().alias("cells"))
    )
    assert records == [
        (name, n, [str(n), text])
        for name in valid_files
        for n, text in enumerate(TEXTS)
    ]
    with pytest.raises(MalformedFileError, match=r"cut off\.csv\.gz.*bad_compression"):
        csv_files.read_csv_in_order(spark, f"{tmp_path}/cut off.csv.gz")


def test_large_compressed_file_is_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 2000)
    (tmp_path / "big.csv.gz").write_bytes(gzip.compress(TABLE))
    records = csv_files.read_folder(spark, str(tmp_path)).records()
    actual = rows(
        records.select(
            "row_no", cells_of().alias("cells"), spark_partition_id().alias("task")
        )
    )
    assert [row[:2] for row in actual] == [
        (n, [str(n), text]) for n, text in enumerate(TEXTS)
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(TEXTS) / 2
    assert [path.name for path in tmp_path.iterdir()] == ["big.csv.gz"]


def test_reads_results_from_compressed_part_files(spark, tmp_path):
    predictions = spark.range(50, numPartitions=3).selectExpr(
        "id AS example_id", "'A' AS prediction"
    )
    predictions.write.csv(
        f"{tmp_path}/0101/result_from_server/result_qa.csv",
        header=True,
        compression="gzip",
    )
    assert rows(read_results(spark, str(tmp_path))) == [
        ("0101", "qa", n, n, "A") for n in range(50)
    ]


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_storage_error_is_not_reported_as_corruption(ending):
    class FailingStream:
        def readinto(self, buffer):
            raise OSError("made-up timeout")

    with pytest.raises(RuntimeError, match="could not read"):
        compressed._read_next_block(
            compressed._OPENERS[ending](
                compressed._StorageReader(FailingStream(), "a file")
            )
        )


def write_binary_files(root, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    return str(root)


def test_compressed_result_is_read_unless_preferred_format_exists(spark, tmp_path):
    files = {
        "result_alone.csv.gz": gzip.compress(b"prediction\nA\nB\n"),
        "result_plain.csv": b"prediction\nC\n",
        "result_plain.csv.gz": b"a damaged archive",
        "result_pieces.csv/part-0.csv": b"prediction\nD\n",
        "result_pieces.csv/part-0.csv.gz": gzip.compress(b"prediction\nD\n"),
        "result_pieces.csv/part-1.csv.gz": gzip.compress(b"prediction\nE\n"),
        "result_pieces.csv.xz": lzma.compress(b"prediction\nolder\n"),
        "result_twice.csv.bz2": bz2.compress(b"prediction\nF\n"),
        "result_twice.csv.gz": gzip.compress(b"prediction\nF\n"),
    }
    write_binary_files(tmp_path / "0101" / "result_from_server", files)
    predictions_by_run = {"alone": "AB", "pieces": "DE", "plain": "C", "twice": "F"}
    expected = [
        (run, *row)
        for run, predictions in predictions_by_run.items()
        for row in enumerate(predictions)
    ]
    assert (
        rows(read_results(spark, str(tmp_path)), "run", "row_no", "prediction")
        == expected
    )
    write_binary_files(
        tmp_path / "0102" / "result_from_server", {"result_crashed.csv.zst": b""}
    )
    with pytest.raises(MalformedFileError, match=r"result_crashed\.csv\.zst.*empty"):
        read_results(spark, str(tmp_path))


def test_reads_compressed_dataset_splits_and_run_logs(spark, tmp_path):
    splits = {
        "train.csv.gz": gzip.compress(TABLE),
        "val.csv": b"n\n7\n",
        "val.csv.gz": b"",
        "test.csv.bak": b"n\n8\n",
    }
    write_binary_files(tmp_path / "sets" / "qa", splits)
    expected = [
        *[("train", str(n), text) for n, text in enumerate(TEXTS)],
        ("val", "7", None),
    ]
    root = f"{tmp_path}/sets"
    for df in (
        read_dataset(spark, root, "qa", "n string, text string"),
        read_dataset_as_text(spark, root, "qa"),
    ):
        assert rows(df, "split", "n", "text") == sorted(expected)
    runs_dir = write_binary_files(
        tmp_path / "runs", {f"qa/{TIDY_LOG}.xz": lzma.compress(b"step,loss\n20,0.5\n")}
    )
    assert rows(read_log_files(spark, runs_dir), "run", "step", "loss") == [
        ("qa", 20, 0.5)
    ]
