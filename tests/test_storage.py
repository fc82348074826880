import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from holdfast.errors import InputError, MissingColumnsError
from holdfast.session import run_concurrently, create_local_df
from holdfast.sources import csv_files, results, storage
from holdfast.sources.csv_records import select_columns
from holdfast.sources.incremental import AppendTable, KeyedTable
from holdfast.sources.outputs import Output
from holdfast.sources.storage import Folder, materialize, scratch_scope, shared_folder
from tests.odd_tables import RUNS, TEXTS
from tests.support import read_csv_parts, rows, write_files


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (files,) = run_concurrently(spark, lambda: materialize(outer_df).inputFiles())
    assert files and not any(Folder(spark, file).exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_readers_only_see_complete_versions(spark, output):
    def publish(fail, **metadata):
        with Output(spark, output).publish(**metadata) as folder:
            write_files(Path(folder), {"data": "x"})
            if fail:
                raise InterruptedError
        return folder

    with pytest.raises(InterruptedError):
        publish(fail=True)
    with pytest.raises(FileNotFoundError):
        Output(spark, output).current()
    committed_path = publish(fail=False, seed=1)
    with pytest.raises(InterruptedError):
        publish(fail=True, seed=2)
    assert (
        Output(spark, output).current()
        == Output(spark, output).finished(seed=1)
        == committed_path
    )
    assert Output(spark, output).finished(seed=2) is None


def test_small_merges_do_not_rewrite_a_large_table(spark, output):
    table = KeyedTable(spark, output, "id bigint, at int, text string", ["id"], "at")
    table.merge(
        spark.range(20_000).selectExpr("id", "1 AS at", "md5(string(id)) AS text")
    )
    table.merge(
        create_local_df(
            spark,
            [(0, 2, None), (1, 0, "older"), (-1, 0, "new")],
            "id bigint, at int, text string",
        )
    )
    merged = rows(table.read())
    assert [row[:2] for row in merged[:3]] == [(-1, 0), (0, 2), (1, 1)] and len(
        merged
    ) == 20_001
    assert table.superseded() == []
    table.compact()
    assert rows(table.read()) == merged and len(table.superseded()) == 2


def test_append_is_idempotent_per_batch_id(spark, output):
    table = AppendTable(spark, output, "id bigint")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert rows(table.read()) == [(0,), (1,)]


def test_csv_round_trip_preserves_values_and_row_order(spark, as_on_a_cluster, output):
    data = [(text, key) for key, text in enumerate(TEXTS * 3)]
    csv_files.write_csv(
        create_local_df(spark, data[::-1], "text string, key int")
        .orderBy("key")
        .drop("key"),
        output,
    )
    assert [row["text"] for row in read_csv_parts(output)] == [
        text or "" for text, _ in data
    ]
    assert rows(csv_files.read_csv_in_order(spark, output)) == [
        (key, text or None) for text, key in data
    ]


def test_csv_round_trip_preserves_random_special_characters(spark, output):
    rng, characters = random.Random(1), 'a ",\n\r\\\0#\t'
    data = [
        (key, *("".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in "ab"))
        for key in range(5000)
    ]
    csv_files.write_csv(
        create_local_df(spark, data, "key int, a string, b string"), output
    )
    assert (
        rows(csv_files.read_back(spark, output, "key int, a string, b string")) == data
    )


def test_part_files_are_read_in_natural_sort_order(spark, tmp_path):
    contents = {100000: "last", 99999: "second", 7: "first", 8: ""}
    root = write_files(
        tmp_path,
        {f"part-{number}.csv": f"word\n{word}" for number, word in contents.items()},
    )
    assert rows(csv_files.read_csv_in_order(spark, root)) == [
        (0, "first"),
        (1, "second"),
        (2, "last"),
    ]


def test_mismatched_headers_are_never_resolved_by_position(spark, tmp_path):
    root = write_files(tmp_path, {"one.csv": "a,b\n1,2\n", "two.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_back(spark, root, "a string, b string").collect()
    with pytest.raises(InputError, match="different headers"):
        csv_files.read_csv_in_order(spark, root)
    assert (
        rows(select_columns(csv_files.read_folder(spark, root), ["a", "c"]), "a", "c")
        == [("1", None)] * 2
    )


def test_read_folder_uses_per_file_headers_for_any_width_and_file_name(spark, tmp_path):
    wide_csv = (
        ",".join(f"c{n}" for n in range(100)) + "\n" + ",".join(map(str, range(100)))
    )
    root = write_files(
        tmp_path,
        {
            "wide [1]*.csv": wide_csv,
            "marked.csv": '\N{BYTE ORDER MARK}\r\n"c99"\r\nx\r\n',
        },
    )
    assert rows(select_columns(csv_files.read_folder(spark, root), ["c99"]), "c99") == [
        ("99",),
        ("x",),
    ]


def test_run_names_round_trip_through_file_paths(spark, output):
    data = [
        ("0101", run, 0, index, "A") for index, run in enumerate([*RUNS, "..", "%"])
    ]
    schema = (
        "batch string, run string, row_no bigint, example_id bigint, prediction string"
    )
    results.write_results(create_local_df(spark, data, schema).drop("row_no"), output)
    assert rows(results.read_results(spark, output)) == sorted(data)
    file_names = create_local_df(spark, data, schema).select(
        "run", csv_files.file_name(col("run"))
    )
    assert all(
        name == csv_files.to_file_name(run) for run, name in file_names.collect()
    )


@pytest.mark.parametrize("text", ["example_id,Prediction\n1,A\n", "example_id\n"])
def test_read_results_rejects_missing_prediction_column(spark, tmp_path, text):
    root = write_files(tmp_path, {"0101/result_from_server/result_qa.csv": text})
    with pytest.raises(MissingColumnsError, match=r"result_qa\.csv"):
        results.read_results(spark, root)


def test_materialize_steps_deletes_intermediate_files_and_restores_config(spark):
    intermediate_files = []
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def build_result():
        intermediate_df = storage.materialize_steps(
            spark, lambda: spark.range(9).repartition(2)
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.groupBy().count()

    assert (
        rows(storage.materialize_steps(spark, build_result)) == [(9,)]
        and spark.conf.get(config_key) == "false"
    )
    assert intermediate_files and not any(
        storage.Folder(spark, file).exists() for file in intermediate_files
    )
