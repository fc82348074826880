"""Tests for typed JSON parsing and chunked state file reads. All states are synthetic, many deliberately malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from holdfast.functions import json_text
from holdfast.operators.states import SavedStates, profile_value_types
from holdfast.plans.logs import publish_run_folders, report_run_folders, tidy_states
from holdfast.session import create_local_df
from holdfast.sources import byte_ranges, json_arrays
from holdfast.sources.manifest import list_files
from holdfast.sources.state_files import STATE_FILE, read_state_files
from holdfast.sources.tables import SCHEMAS
from tests.odd_tables import INF, NAN
from tests.support import assert_same_rows, rows, write_files

EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "\\\\",
    "],[",
    "}{",
    "é😀",
    "NaN",
    ',"log_history":[',
    "\n",
]


def write_state_files(root, states: dict[str, str]) -> str:
    return write_files(
        root, {f"{run}/{STATE_FILE}": text for run, text in states.items()}
    )


def test_parse_typed_fields_preserves_value_types(spark):
    entry = r'{"a" : NaN, "b":"NaN", "c":-1.5, "d":"12", "e":true, "f":"true", "g":["s"], "h":{}, "i":null,"\"j:":"s"}'
    (fields,) = spark.range(1).select(json_text.parse_typed_fields(lit(entry))).first()
    expected_types = [
        "number",
        "string",
        "number",
        "string",
        "boolean",
        "string",
        "array",
        "object",
        "string",
    ]
    expected_values = ["NaN", "NaN", "-1.5", "12", "true", "true", '["s"]', "{}", "s"]
    assert fields == dict(
        zip([*"abcdefgh", '"j:'], zip(expected_types, expected_values))
    )


def test_numeric_strings_are_not_coerced_to_numbers(spark, tmp_path):
    histories = {
        "strings": r'[{"note":"Infinity","loss":"NaN","entropy":"\u004eaN","step":"7"}]',
        "mixed": '[{"loss":"NaN","Infinity":1},{"loss":NaN,"note":"is -Infinity, \\"NaN\\"","entropy":-Infinity}]',
        "unreadable": "[{NaN:1}]",
    }
    states = [
        (index, run, f'{{"log_history":{history}}}')
        for index, (run, history) in enumerate(histories.items())
    ]
    states = create_local_df(spark, states, SCHEMAS["trainer_states"])
    cells = publish_run_folders(states, f"{tmp_path}/folders")["cells"]
    expected = [(0, 0, "Infinity", 1.0), (1, 1, "entropy", -INF), (1, 2, "loss", NAN)]
    assert_same_rows(cells.collect(), [("mixed", *cell) for cell in expected])
    assert [path.name for path in tmp_path.glob("folders/v00001/[!._]*")] == ["mixed"]
    log = tidy_states(states, f"{tmp_path}/tidy")["log"].select(
        "run", "entry_no", "step", "loss", "entropy"
    )
    nulls = [None] * 3
    assert_same_rows(
        log.collect(),
        [("strings", 0, *nulls), ("mixed", 0, *nulls), ("mixed", 1, None, NAN, -INF)],
    )
    type_profile = profile_value_types(SavedStates.from_texts(states).entries()).where(
        "run = 'mixed' AND field = 'loss'"
    )
    assert rows(type_profile.drop("run", "field")) == [
        ("number", 1, 1, 1),
        ("string", 1, 0, 0),
    ]


def test_string_entries_are_not_parsed_as_objects(spark, output):
    history = [
        '{"step":1,"loss":9}',
        {"step": 2, "tags": ["a", '"],"b', NAN]},
        '\n {"step":3}',
        "NaN",
        "$1",
        "",
    ]
    states = create_local_df(
        spark,
        [(1, "qa", json.dumps({"log_history": history}))],
        SCHEMAS["trainer_states"],
    )
    steps = rows(tidy_states(states, output)["log"], "entry_no", "step", "loss")
    assert steps == [
        (index, 2 if index == 1 else None, None) for index in range(len(history))
    ]
    entries = SavedStates.from_texts(states).entries()
    assert json.dumps(
        [json.loads(entry) for _, _, entry in rows(entries)]
    ) == json.dumps(history)
    assert rows(profile_value_types(entries), "field", "kind", "n_values") == [
        ("step", "number", 1),
        ("tags", "array", 1),
    ]


def make_fuzzed_states(count: int) -> dict[str, str]:
    rng = random.Random(3)

    def random_value(depth: int):
        scalars = [
            rng.choice(EDGE_CASE_STRINGS) * rng.randrange(4),
            rng.randrange(9),
            NAN,
            None,
        ]
        return rng.choice(
            [
                *scalars,
                random_array(depth - 1),
                {rng.choice(EDGE_CASE_STRINGS): random_value(depth - 1)},
            ]
            if depth
            else scalars
        )

    def random_array(depth: int) -> list:
        return [random_value(depth) for _ in range(rng.randrange(5))]

    def random_state(step: int) -> str:
        fields = [
            ("log_history", random_array(2)),
            ("global_step", step),
            ("other", random_array(1)),
            ("more", random_value(2)),
        ]
        text = json.dumps(
            dict(rng.sample(fields, 4)),
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        offset = rng.choice(
            [index for index, character in enumerate(text) if character in '[]{},"']
        )
        return rng.choice(
            [
                text,
                text[:offset]
                + rng.choice(["", *'[]{},"\\', ",,"])
                + text[offset + rng.randrange(2) :],
            ]
        )

    edge_cases = [
        "",
        " " * 50,
        '{"log_history":[1,2,3,4,5],"log_history":[6,7,8,9]}',
        '{"log_history":[1,2,3,4,5,6]} [7]',
    ]
    edge_cases += [
        '{"log_history":[%s]}' % body
        for body in (" " * 40, "1," + " " * 40, " " * 40 + ",1")
    ]
    edge_cases += [
        '[{"log_history":[1,2,3,4,5,6,7]},[1]]',
        '{"log_history":{"a":1,"b":2,"c":3}}',
        '{"a":[1,2,3,4,5,6,7,8,9]}',
    ]
    return {
        f"run{index}": text
        for index, text in enumerate([*edge_cases, *map(random_state, range(count))])
    }


def reference_log_history(text: str) -> list[str] | None:
    try:
        history = json.loads(text)["log_history"]
    except (ValueError, KeyError, TypeError):
        return None
    return history if isinstance(history, list) else None


@pytest.mark.parametrize("chunk_bytes", [5, 23, 1 << 20])
def test_read_state_files_matches_reference_parser_for_any_chunk_size(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", chunk_bytes)
    texts = make_fuzzed_states(300)
    histories = {
        run: history
        for run, text in texts.items()
        if (history := reference_log_history(text)) is not None
    }
    saved_states = read_state_files(spark, write_state_files(tmp_path, texts))
    assert rows(saved_states.unreadable(), "run") == [
        (run,) for run in sorted(set(texts) - set(histories))
    ]
    expected_summaries = [
        (run, len(history), json.loads(texts[run]).get("global_step"))
        for run, history in histories.items()
    ]
    assert rows(saved_states.newest(), "run", "n_entries", "global_steps") == sorted(
        expected_summaries
    )
    actual = rows(saved_states.entries())
    assert [row[:2] for row in actual] == sorted(
        (run, index)
        for run, entries in histories.items()
        for index in range(len(entries))
    )
    for run, entry_no, entry in actual:
        if (expected := histories[run][entry_no]) is not None:
            assert json.dumps(json.loads(entry)) == json.dumps(expected)


def test_long_history_is_parsed_by_multiple_tasks(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 20_000)
    history = [
        {"step": step, "loss": 1 / (1 + step), "note": 'a "],[" b'}
        for step in range(10_000)
    ]
    text = json.dumps(
        {"epoch": 3, "log_history": history, "global_step": 10_000}, indent=2
    )
    root = write_state_files(
        tmp_path / "runs", {"long": text, "cut off": text[:-1000], "crashed": ""}
    )
    outlines, array_chunks = json_arrays.split_at_arrays(list_files(spark, [root]))
    partition_sizes = Counter()
    for path, partition_id, size in array_chunks.select(
        "file_path", spark_partition_id(), length("text")
    ).collect():
        assert size < 2 * 20_000 and "cut off" not in path
        partition_sizes[partition_id] += size
    assert (
        max(partition_sizes.values()) < len(text) / 2
        and outlines.agg(F.max(length("text"))).first()[0] < 100
    )

    entries = read_state_files(spark, root).entries()
    assert [
        (entry_no, json.loads(entry)) for _, entry_no, entry in rows(entries)
    ] == list(enumerate(history))
    outputs = report_run_folders(spark, root, output)
    assert rows(outputs["report"], "run", "global_steps", "train_step") == [
        ("long", 10_000, 9999)
    ]
    assert rows(outputs["quarantine"], "run", "state_json") == [
        ("crashed", ""),
        ("cut off", None),
    ]


def test_state_with_oversized_byte_range_is_marked_unreadable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 100)
    monkeypatch.setattr(byte_ranges, "MAX_RANGE_BYTES", 1000)
    states = {
        "many": {"log_history": ["x"] * 2000},
        "entry": {"log_history": ["x" * 2000]},
    }
    states["outline"] = {"log_history": [], "notes": {f"{n}": n for n in range(2000)}}
    saved_states = read_state_files(
        spark,
        write_state_files(
            tmp_path, {run: json.dumps(state) for run, state in states.items()}
        ),
    )
    assert rows(saved_states.states, "run", "readable") == [
        ("entry", False),
        ("many", True),
        ("outline", False),
    ]
