"""Tests for the strict CSV reader and the upload jobs. All files are synthetic, and many are deliberately malformed."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.errors import MalformedFileError
from holdfast.plans import corpus, inference, scoring, uploads
from holdfast.session import create_local_df
from holdfast.sources import byte_ranges, csv_files, csv_records
from holdfast.sources.csv_records import CsvFiles, cells_of
from holdfast.sources.manifest import list_files
from holdfast.sources.outputs import Output
from holdfast.sources.tables import SCHEMAS, read_table
from holdfast.tasks import QA
from tests.odd_tables import UPLOADS
from tests.support import physical_plan, rows, write_files


def parse(text):
    """Parse CSV text character by character and return ``(status, header, valid records, error line)``."""
    records, state, line = [], "line", 1
    for token in re.findall(
        r"\r\n|.", (text or "").removeprefix("\N{BYTE ORDER MARK}"), re.DOTALL
    ):
        if state == "line" and token not in ("\n", "\r\n"):
            records.append((line, cells := [""]))
        line += token.endswith("\n")
        if state == "quoted":
            state, cells[-1] = (
                ("closed", cells[-1]) if token == '"' else (state, cells[-1] + token)
            )
        elif token in ("\n", "\r\n"):
            state = "line"
        elif token == ",":
            state = "cell"
            cells.append("")
        elif token == '"' and state != "plain":
            state, cells[-1] = "quoted", cells[-1] + '"' * (state == "closed")
        else:
            state, cells[-1] = "plain", cells[-1] + token
    if not records:
        return "empty", [], [], None
    header, *body = [cells for _, cells in records]
    for index, (line, cells) in enumerate(records):
        if (has_unclosed_quote := state == "quoted" and index == len(body)) or len(
            cells
        ) > len(header):
            return (
                "open_quote" if has_unclosed_quote else "wide_record",
                header,
                body[: max(index - 1, 0)],
                line,
            )
    return "ok", header, body, None


def pad_record(record, header):
    return [cell or None for cell in record] + [None] * (len(header) - len(record))


def assert_matches_reference_parser(csv: CsvFiles, files: dict[str, str]) -> None:
    report, records = {}, {}
    for path, (status, header, body, line) in zip(files, map(parse, files.values())):
        report[path] = (
            status,
            len(body),
            sum(len(record) < len(header) for record in body),
            line,
        )
        records |= {
            (path, n): (header, pad_record(record, header))
            for n, record in enumerate(body)
            if status == "ok"
        }
    assert {
        row[0]: row[1:] for row in uploads.build_fault_report(csv).collect()
    } == report
    actual = csv.records().select("file_path", "row_no", "header", cells_of()).collect()
    assert (
        len(actual) == len(records) and {row[:2]: row[2:] for row in actual} == records
    )


def make_fuzzed_files(count: int) -> dict[str, str]:
    rng = random.Random(4)
    tokens = ["a", "é", ",", '"', '""', "\n", "\n", "\r\n", "\rx", ',"', '",', "﻿"]
    texts = [
        rng.choice(["x,y,z\n", "\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(24)))
        for _ in range(count)
    ]
    return {
        f"{index}.csv": text
        for index, text in enumerate(["", *filter(None, UPLOADS), *texts])
    }


def test_text_validation_and_parsing_match_reference_parser(spark, sample_dir):
    files = (
        make_fuzzed_files(1500)
        | dict(read_table(spark, sample_dir, "dataset_files").collect())
        | {"null": None, "none": ""}
    )
    texts = create_local_df(spark, list(files.items()), SCHEMAS["dataset_files"])
    assert_matches_reference_parser(CsvFiles.from_texts(texts), files)


@pytest.mark.parametrize("chunk_bytes", [3, 4, 17, 1 << 20])
def test_parsing_is_independent_of_chunk_boundaries(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", chunk_bytes)
    assert_matches_reference_parser(
        csv_files.read_folder(
            spark, write_files(tmp_path / "a b+", make_fuzzed_files(300))
        ),
        make_fuzzed_files(300),
    )


def test_large_multiline_file_is_split_across_partitions(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 20_000)
    texts = [f'{n}\r\n"x",\n' * (20_000 if n == 77 else n % 4) for n in range(9000)]
    body = "".join(
        '{},"{}"\r\n'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    )
    df = csv_files.read_csv_in_order(
        spark, write_files(tmp_path, {"big.csv": f"n,text\r\n{body}"}) + "/big.csv"
    )
    actual = rows(df.withColumn("task", spark_partition_id()))
    assert [row[:3] for row in actual] == [
        (n, str(n), text or None) for n, text in enumerate(texts)
    ]
    assert max(Counter(row[3] for row in actual).values()) < len(texts) / 2


def test_valid_file_records_are_read_once_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 16)
    csv = csv_files.read_folder(
        spark, write_files(tmp_path, {"a.csv": "x\n" * 100, "b.csv": "x\n1\n"})
    )
    downstream, upstream = physical_plan(
        csv.where("file_path = 'a.csv'").records()
    ).split("ArrowEvalPython")
    assert "Exchange" not in downstream and "a.csv" in upstream


@pytest.mark.parametrize(
    "rest",
    ["a,b\n" * 50_000, "a" * 200_000, '""' * 100_000],
    ids=["lines", "one line", "quotes"],
)
def test_byte_ranges_exclude_content_after_unclosed_quote(
    spark, tmp_path, monkeypatch, rest
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 1001)
    root = write_files(tmp_path, {"open.csv": f'x,y\n1,2\n3,"{rest}'})
    assert rows(uploads.build_fault_report(csv_files.read_folder(spark, root))) == [
        ("open.csv", "open_quote", 1, 0, 3)
    ]
    assert rows(
        csv_records._align_ranges_to_records(list_files(spark, [root])), "start", "end"
    ) == [(0, 8), (8, 8)]


@pytest.mark.parametrize("chunk_bytes", [7, 500])
def test_reports_line_numbers_for_invalid_utf8_and_oversized_records(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(byte_ranges, "MAX_RANGE_BYTES", 1000)
    valid_prefix = 'x\né\n"a\nb"\n'
    (tmp_path / "latin.csv").write_bytes(
        valid_prefix.encode() + '"c\né"\n1,2\n'.encode("latin-1")
    )
    root = write_files(
        tmp_path, {"long.csv": valid_prefix + '"' + "stray\n" * 1000 + '"\nz\n'}
    )
    report = rows(uploads.build_fault_report(csv_files.read_folder(spark, root)))
    assert report == [
        ("latin.csv", "not_utf8", 2, 0, 5),
        ("long.csv", "long_record", 2, 0, 5),
    ]


@pytest.mark.parametrize(
    "record, fault",
    [('q,"open,yes,qa', "open_quote"), ("q,with, comma,yes,qa", "wide_record")],
)
def test_jobs_reject_malformed_file_with_path_and_line_number(
    spark, tmp_path, output, recorder, record, fault
):
    valid_csv = 'question,context,final_decision,dataset\nq,"two\nlines",yes,qa\n'
    files = {
        "mix/train.csv": f"{valid_csv}{record}\nq,c,no,qa\n",
        "mix/val.csv": valid_csv,
    }
    root = write_files(
        tmp_path, files | {"0101/result_from_server/result_qa.csv": "prediction\nA\n"}
    )
    malformed_path = f"{root}/mix/train.csv"
    families = create_local_df(spark, [], SCHEMAS["run_families"])
    for job in (
        lambda: corpus.build_corpus_from_files(spark, root, ["mix"], output),
        lambda: inference.generate_from_file(
            spark, malformed_path, recorder.checkpoints(qa=" A"), "qa", output
        ),
        lambda: scoring.score_result_folder(
            spark, malformed_path, root, families, output
        ),
    ):
        with pytest.raises(MalformedFileError, match=rf"mix/train\.csv.*{fault}.*4"):
            job()


def test_each_valid_test_file_produces_result_preserving_its_columns(
    spark, output, recorder
):
    files = {f"u{index}/test.csv": text for index, text in enumerate(UPLOADS)}
    files["../_x/test.csv"] = "prediction,context,question,x,x\nold,c,q,1,2\n"
    files["u/train.csv"] = "question,context\nq,c\n"
    csv = CsvFiles.from_texts(
        create_local_df(spark, list(files.items()), SCHEMAS["dataset_files"])
    )
    outputs = uploads.generate_result_files(
        csv, recorder.checkpoints(qa=" no."), "qa", output
    )
    expected, accepted = {}, set()
    for path, (status, header, body, _) in zip(files, map(parse, files.values())):
        if (
            path.endswith("test.csv")
            and status == "ok"
            and set(QA.inputs) <= set(header)
        ):
            accepted.add(path)
            columns = header + [
                name
                for name in ("prompt", "prediction", "raw_generation")
                if name not in header
            ]
            for row_no, cells in enumerate(
                pad_record(record, columns) for record in body
            ):
                prompt = QA.template.format(
                    **{name: cells[columns.index(name)] or "" for name in QA.inputs}
                )
                generated = {
                    "prompt": prompt,
                    "prediction": "No",
                    "raw_generation": f"{prompt} no.",
                }
                expected[path, row_no] = columns, [
                    generated.get(name, cell) for name, cell in zip(columns, cells)
                ]
    assert {row[:2]: row[2:] for row in outputs["results"].collect()} == expected
    assert set(dict(rows(outputs["rejected"]))) == set(files) - accepted - {
        "u/train.csv"
    }
    written = csv_files.read_written(
        spark, f"{Output(spark, output).current()}/results"
    ).files
    assert set(dict(rows(written, "file_path", "status"))) == accepted


def test_builds_variant_per_complete_upload_and_merges_columns_only_in_train(
    spark, tmp_path
):
    files = {
        "a/qa/train.csv": "question,text,question\n"
        + "".join(f"q{n},t{n},second\n" for n in range(40)),
        "a/stress/train.csv": 'text,dataset,label\n"x\r\ny",old,1\nshort\n',
        "a/stress/val.csv": "label,label\n0,1\n",
        "a/stress/test.csv": "text\n",
        "b/qa/train.csv": 'q\n"open',
        "b/stress/train.csv": "text\n",
        "b/stress/val.csv": "text\n",
    }

    texts = create_local_df(spark, list(files.items()), SCHEMAS["dataset_files"])
    outputs = uploads.mix_dataset_folders(
        CsvFiles.from_texts(texts), f"{tmp_path}/first"
    )
    first, second, *replayed, val = rows(outputs["variants"])
    header = ["text", "dataset", "label", "question"]
    assert first == ("a", "train", 0, "stress", header, ["x\r\ny", "stress", "1", None])
    assert second == (
        "a",
        "train",
        1,
        "stress",
        header,
        ["short", "stress", None, None],
    )
    assert val == ("a", "val", 0, "stress", ["label", "dataset"], ["0", "stress"])
    assert [row[2:5] for row in replayed] == [(n, "qa", header) for n in range(2, 8)]
    assert (
        len(
            {tuple(row[5]) for row in replayed}
            & {(f"t{n}", "qa", None, f"q{n}") for n in range(40)}
        )
        == 6
    )
    assert (
        tmp_path / "first/v00001/variants/a/stress-replay/test.csv"
    ).read_text() == "text,dataset\n"
    assert rows(outputs["sizes"]) == [("a", 2, 8)]
    assert rows(outputs["skipped"]) == [
        ("b", "qa/train.csv", "open_quote"),
        ("b", "stress/test.csv", "missing"),
    ]
    from_storage = csv_files.read_folder(
        spark, write_files(tmp_path / "uploads", files)
    )
    assert rows(
        uploads.mix_dataset_folders(from_storage, f"{tmp_path}/second")["variants"]
    ) == rows(outputs["variants"])
