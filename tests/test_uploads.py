import random
import re

import pytest

from holdfast.errors import MissingColumnsError
from holdfast.operators import uploads
from holdfast.plans.datasets import import_files, import_folder
from holdfast.queries.datasets import import_dataset_files
from holdfast.session import create_local_df
from holdfast.sources.csv_records import CsvFiles
from holdfast.sources.tables import SCHEMAS, read_table
from holdfast.tasks import QA, STRESS
from tests.odd_tables import QA_HEADER
from tests.support import assert_same_rows, rows, write_files

FIELDS = [*STRESS.columns, *QA.columns]
COLUMNS = ["file_path", "row_no", "dataset", "split", *FIELDS]


def reference_parse_csv(text):
    """Parse CSV text character by character, returning no records if a quote is unclosed."""
    records, fields, state = [], [], "line"
    for token in re.findall(
        r"\r\n|.", text.removeprefix("\N{BYTE ORDER MARK}"), re.DOTALL
    ):
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += "" if token == '"' else token
        elif token in ("\n", "\r\n"):
            state = "line"
        else:
            if state == "line":
                records.append(fields := [""])
            if token == ",":
                fields.append("")
                state = "cell"
            elif token == '"' and state != "plain":
                fields[-1] += '"' if state == "closed" else ""
                state = "quoted"
            else:
                fields[-1] += token
                state = "plain"
    return [] if state == "quoted" else records


def reference_import_rows(files):
    for path, text in files:
        match = re.fullmatch(r"[^/]+/(qa|stress)/(train|val|test)\.csv", path)
        header, *records = reference_parse_csv(text or "") or [[]]
        required_columns = match and {"qa": QA, "stress": STRESS}[match[1]].columns
        if (
            match
            and set(required_columns) <= set(header)
            and all(len(record) <= len(header) for record in records)
        ):
            for row_no, record in enumerate(records):
                padded_record = record + [""] * len(header)
                values = {
                    name: padded_record[header.index(name)] for name in required_columns
                }
                yield path, row_no, *match.groups(), *[
                    values.get(name) or None for name in FIELDS
                ]


def make_uploads_df(spark, files):
    return create_local_df(spark, files, SCHEMAS["dataset_files"])


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "empty_dir"])
def test_import_matches_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = read_table(spark, data_dir, "dataset_files").collect()
    assert_same_rows(
        import_dataset_files(spark, data_dir).collect(), reference_import_rows(files)
    )


def test_import_matches_reference_parser_on_random_files(spark, output):
    # Fuzz the parser with synthetic, deliberately malformed files.
    rng = random.Random(3)
    fragments = ["a", "b c", ",", '"', '""', "\n", "\r\n", "\r", ',"', '",']
    texts = [
        f"{QA_HEADER}\n" + "".join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    files = [(f"u{index}/qa/train.csv", text) for index, text in enumerate(texts)]
    expected = list(reference_import_rows(files))
    assert len(expected) > 1000
    assert_same_rows(
        rows(import_files(make_uploads_df(spark, files), output)["examples"], *COLUMNS),
        expected,
    )


def test_large_file_is_split_across_partitions(spark, as_on_a_cluster):
    files = [
        (
            "u/qa/test.csv",
            QA_HEADER
            + '\nq,"say ""'
            + '"" a\n' * 50_000
            + '",no'
            + "\nq,c,yes" * 20_000,
        )
    ]
    csv_files = CsvFiles.from_texts(make_uploads_df(spark, files))
    examples_df = uploads.parse_files(csv_files)
    assert uploads.find_rejected_files(csv_files).isEmpty()
    assert_same_rows(rows(examples_df, *COLUMNS), reference_import_rows(files))
    assert examples_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_import_folder_quarantines_invalid_files_with_reasons(spark, tmp_path, output):
    # Synthetic files, most of them deliberately invalid.
    files = {
        "u 1/qa/train.csv": f'{QA_HEADER}\r\n007,"a\r\nb",NA\r\n',
        "u 1/qa/val.csv": "question,context\n",
        "u 1/qa/test.csv": f'{QA_HEADER}\n"open',
        "u2/qa/test.csv": f"{QA_HEADER}\n1,2,3,4",
        "u2/trivia/test.csv": QA_HEADER,
        "u2/qa/test.csv.bak": QA_HEADER,
    }
    input_dir = write_files(tmp_path / "in box", files)
    (tmp_path / "in box/u2/qa/val.csv").write_bytes(b"\xff\xfe")
    outputs = import_folder(spark, input_dir, output)
    assert rows(outputs["examples"], "file_path", *QA.columns) == [
        ("u 1/qa/train.csv", "007", "a\r\nb", "NA")
    ]
    assert dict(rows(outputs["quarantine"], "file_path", "reason")) == {
        "u 1/qa/val.csv": "missing columns: final_decision",
        "u 1/qa/test.csv": "unclosed quote",
        "u2/qa/test.csv": "record wider than header",
        "u2/trivia/test.csv": "unknown dataset",
        "u2/qa/test.csv.bak": "path is not UPLOAD/DATASET/SPLIT.csv",
        "u2/qa/val.csv": "no readable text",
    }


def test_strict_header_check_reports_file_and_missing_columns(spark):
    files_df = make_uploads_df(
        spark, [("good.csv", QA_HEADER), ("bad.csv", "question")]
    )
    required = {"inference": QA.inputs}
    with pytest.raises(MissingColumnsError, match=r"bad\.csv.*context"):
        uploads.check_headers(files_df, required, strict=True)
    assert (
        uploads.check_headers(
            files_df.where("file_path = 'good.csv'"), required, strict=True
        )
        .first()
        .passed
    )
