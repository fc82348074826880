"""A small experiment dataset of edge-case rows. All data, including the corrupted files, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Regex, Tokenizer, models, pre_tokenizers, processors

from holdfast.sources.tables import EVAL_METRICS, SCHEMAS, TRAIN_METRICS

NAN, INF = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "plain words here",
    " padded\u00a0",
    'a "quoted", b',
    '"',
    "back\\slash\\",
    "one\ntwo\r\nthree\rfour",
    "ends in return\r",
    "\r\n",
    "{context} {question} {text} 100% $1",
    "the ANSWER: maybe so",
    "\u9752\u77f3 \U0001f643 e\u0301\u3000wide\x1cgap\x85next",
    "#hash",
    "\ufeffmarked",
    "nul\x00byte",
    "words " * 300,
]
QA_LABELS = [
    "yes",
    "yes",
    "no",
    "no",
    "maybe",
    "Yes",
    "NO",
    " yes ",
    "A",
    "c",
    "unsure",
    "",
    None,
]
STRESS_LABELS = [
    "1",
    "0",
    "1",
    "0",
    "1.0",
    "0.0",
    "b",
    "no stress",
    "STRESS",
    " 1\u00a0",
    "2",
    "",
    None,
]
PREDICTIONS = [
    *["Yes", "No", "Maybe", "A", "b", "C"] * 3,
    *[
        " yes\n",
        "c\u00a0",
        "YES",
        "unsure",
        "Stress",
        "No Stress",
        "1.0",
        "(A",
        "NA",
        '"A"',
        "a,\r\nb",
    ],
    *["\uff21", "\U0001f643", "\x1f", "", None],
]
CONTINUATIONS = [
    " yes.",
    "\n NO, because",
    " A) x",
    " b",
    "\u00a0c\u00a0",
    " Not sure",
    " .yes",
    "",
    " (A",
    "unsure",
]
RUNS = [
    *[
        "base",
        "qa",
        "stress",
        "stress-replay",
        "stress-",
        "mood",
        "mood-x-y",
        "Stress-old",
        "swap",
        "swap-v2",
    ],
    *[
        "flip",
        "self",
        "self-child",
        "lost",
        "",
        "-",
        "_hidden",
        "qa-a/b c%20+*?[x]{y}:=\u00e9",
        'qa-"q",\nline',
        "007",
    ],
]
FOLDERS = [
    "qa",
    "stress",
    "stress-replay",
    "mood",
    "base",
    "lost",
    "",
    "007",
    "qa-a/b:%",
    "stress-bad",
]
BATCHES = ["0101", "0202", "1231", "", "_draft", "a b/c*"]
FAMILIES = {
    "base": None,
    "qa": "base",
    "stress": "qa",
    "mood": "stress-replay",
    "swap": "flip",
    "flip": "swap-v2",
    "self": "self",
    "lost": "gone-v0",
    "": "qa",
}
EDGE_CASE_METRICS = [None, NAN, INF, -INF, 0.0, 1.5, -1.0]
EXTREME_IDS = [
    -(2**63),
    -(2**40),
    -65,
    -1,
    0,
    63,
    64,
    2**14 - 1,
    2**14,
    2**39,
    2**53 + 1,
    2**63 - 1,
]

QA_HEADER = "question,context,final_decision"
UPLOADS = [
    None,
    "",
    "\n\r\n",
    QA_HEADER,
    f"{QA_HEADER}\nq,c,yes",
    f"\ufeff\r\n\n{QA_HEADER}\r\n\r\nq,c,yes\r\n\n\nq,c,yes\r\n",
    '"final_decision",topic,"context",question,context\nno,t,"one\r\n\r\ntwo, ""three""",5" pipe,second\n',
    f'{QA_HEADER}\nshort\n,,\n""\n \nNA,lone\rreturn,""""\n',
    f'{QA_HEADER}\n"closed"tail,"",x\n',
    f"{QA_HEADER},split,dataset,label\nq,c,yes,other,other,other\n",
    f",{QA_HEADER}\n0,q,c,yes\n",
    f'"a,b",{QA_HEADER}\n0,q,c,yes\n',
    f"{QA_HEADER}\nq,c,yes,\n",
    f'{QA_HEADER}\nq,c,yes\nq,"cut off',
    f'{QA_HEADER}\nq,c,"cut after a doubled quote""',
    "Question, context,final_decision\nq,c,yes\n",
    "subreddit,text,label\nboard,post,1.0\n",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_schema(name: str) -> pa.Schema:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.schema([(field, _ARROW_TYPES[data_type]) for field, data_type in fields])


def write_tables(tables: dict[str, list[dict]], folder: Path) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(name)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    qa = [
        {"example_id": key, "topic": rng.choice(TEXTS), **_make_qa_row(rng)}
        for key in _random_ids(rng, 70)
    ]
    example_ids = [row["example_id"] for row in qa]
    gold_ids = sorted(row["example_id"] for row in qa if row["split"] == "test")
    tables = {
        "qa_examples": qa,
        "stress_posts": [
            {"example_id": key, **_make_stress_row(rng)} for key in _random_ids(rng, 50)
        ],
        "mixed_examples": _make_mixed_rows(rng),
        "dataset_files": _make_file_rows(),
        "predictions": _with_duplicates(
            rng, _make_prediction_rows(rng, gold_ids, example_ids)
        ),
        "generations": _with_duplicates(
            rng, _make_generation_rows(rng, [*gold_ids, *example_ids[:5], None])
        ),
        "trainer_logs": _with_duplicates(rng, _make_log_rows(rng)),
        "train_runs": [
            {
                "run": run,
                "epochs": 3,
                "global_steps": rng.choice([444, None]),
                "logging_steps": logging_steps,
            }
            for run, logging_steps in zip(
                [*RUNS[1:], "unlogged"], [20, 20, 10, 0, -20, None, 7] * 3
            )
        ],
        "trainer_states": _make_state_rows(rng),
        "prompt_templates": [
            {
                "task": "qa",
                "template_text": " {{x}} {other} 5%\nQ: {question}\nC: {context} {question}\nAnswer:\n",
            },
            {
                "task": "stress",
                "template_text": "{text}\nBoard: {subreddit}\nAnswer:\n",
            },
        ],
        "run_families": [
            {"family": family, "parent_run": parent}
            for family, parent in FAMILIES.items()
        ],
        "model_tokens": _tokens(rng),
        **_make_language_model_tables(random.Random(seed)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def without_gold(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return tables | {
        "qa_examples": [row for row in tables["qa_examples"] if row["split"] != "test"]
    }


def without_rows(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    static_tables = (
        "prompt_templates",
        "model_tokens",
        "subword_tokenizers",
        "next_token_weights",
    )
    return {
        name: rows if name in static_tables else [] for name, rows in tables.items()
    }


def tokenizer_file(merges: list[tuple[str, str]]) -> str:
    """Return the JSON for a byte-level BPE tokenizer with the given merges."""
    special_tokens = ["<|unknown|>", "<|end|>", "<|begin|>"]
    tokens = dict.fromkeys(
        [
            *special_tokens,
            *sorted(pre_tokenizers.ByteLevel.alphabet()),
            *map("".join, merges),
        ]
    )
    tokenizer = Tokenizer(
        models.BPE({token: index for index, token in enumerate(tokens)}, merges)
    )
    tokenizer.add_special_tokens(special_tokens)
    splitter = pre_tokenizers.Split(Regex(r"[ \n]"), "merged_with_next")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    tokenizer.post_processor = processors.TemplateProcessing(
        "<|begin|> $A", special_tokens=[("<|begin|>", 2)]
    )
    return tokenizer.to_str()


def _random_ids(rng: random.Random, count: int) -> list[int]:
    return sorted(
        [*EXTREME_IDS, *rng.sample(range(20_000, 90_000), count - len(EXTREME_IDS))]
    )


def _random_split(rng: random.Random) -> str:
    return rng.choice([*["train", "test"] * 5, "val", "val", "dev set", ""])


def _make_qa_row(rng: random.Random) -> dict:
    question, context = rng.choices(TEXTS, k=2)
    return {
        "split": _random_split(rng),
        "question": question,
        "context": context,
        "final_decision": rng.choice(QA_LABELS),
    }


def _make_stress_row(rng: random.Random) -> dict:
    subreddit, text = rng.choices(TEXTS, k=2)
    return {
        "split": _random_split(rng),
        "subreddit": subreddit,
        "text": text,
        "label": rng.choice(STRESS_LABELS),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    start = rng.choice(
        [datetime(2025, 3, 9, 9, tzinfo=UTC)] * 6
        + [datetime(1969, 12, 31, 22, tzinfo=UTC), None]
    )
    return start and start + timedelta(
        seconds=rng.choice([0, 1800, 3599.999, 3600, 7300])
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_mixed_rows(rng: random.Random) -> list[dict]:
    rows = []
    for key in _random_ids(rng, 110):
        folder = rng.choice(FOLDERS)
        tags = ["qa", "stress", " QA\n", "Stress\u00a0"] + (
            [None, "", "q a", "trivia"] if "bad" in folder else []
        )
        tagged_row = {"row_id": key, "folder": folder, "dataset": rng.choice(tags)}
        rows.append(tagged_row | _make_qa_row(rng) | _make_stress_row(rng))
    return [
        *rows,
        {"row_id": 5, "folder": "qa-untrained", "split": "test", "dataset": "trivia"},
    ]


def _make_file_rows() -> list[dict]:
    paths = [
        "qa/train.csv",
        "stress/val.csv",
        "qa/test.csv.bak",
        "trivia/test.csv",
        "deep/qa/val.csv",
    ]
    return [
        {"file_path": f"u{index}/{path}", "csv_text": text}
        for index, text in enumerate(UPLOADS)
        for path in paths
    ]


def _make_prediction_rows(
    rng: random.Random, gold_ids: list[int], example_ids: list[int]
) -> list[dict]:
    rows = []
    for run in RUNS:
        for batch in [BATCHES[0], *rng.sample(BATCHES[1:], rng.choice([0, 0, 2]))]:
            noise_ids = rng.choices([*example_ids, 12345, None], k=len(gold_ids))
            ids = rng.choice(
                [
                    gold_ids,
                    gold_ids,
                    gold_ids[::-1],
                    gold_ids[:9],
                    gold_ids + noise_ids,
                    noise_ids,
                    [None],
                ]
            )
            for key in ids:
                prediction = {
                    "prediction": rng.choice(PREDICTIONS),
                    "written_at": _random_timestamp(rng),
                }
                rows.append(
                    {"batch": batch, "run": run, "example_id": key, **prediction}
                )
    return [
        {"prediction_id": key, **row}
        for key, row in zip(_random_ids(rng, len(rows)), rows)
    ]


def _make_generation_rows(
    rng: random.Random, example_ids: list[int | None]
) -> list[dict]:
    rows = []
    for key in _random_ids(rng, 260):
        prompt = rng.choice([f"{rng.choice(TEXTS)}\nAnswer:\n"] * 8 + [""])
        rows.append(
            {
                "generation_id": key,
                "run": rng.choice(
                    ["base", "qa", "stress", "stress-replay", "mood", "", "lost"]
                ),
                "example_id": rng.choice(example_ids),
                "raw_generation": rng.choice(
                    [prompt + rng.choice(CONTINUATIONS)] * 8 + [None]
                ),
                "prompt_chars": rng.choice([len(prompt)] * 6 + [None, -3, 2**31 - 1]),
                "generated_at": _random_timestamp(rng),
            }
        )
    return [*rows, {"generation_id": 7, "run": "no-ids"}]


def _make_log_history(rng: random.Random, length: int) -> list[dict]:
    entries = []
    for _ in range(length):
        metrics = rng.choice(
            [
                TRAIN_METRICS,
                TRAIN_METRICS[:2],
                EVAL_METRICS,
                TRAIN_METRICS + EVAL_METRICS,
            ]
        )
        values = {
            name: rng.choice([rng.uniform(0.1, 4)] * 14 + EDGE_CASE_METRICS)
            for name in metrics
        }
        step = rng.choice(
            [20 * rng.randrange(1, 12)] * 8 + [None, 0, -20, 7, 2**14, 2**40]
        )
        entries.append(
            {
                "step": step,
                "epoch": rng.choice([0.5, 1.0, 1.5, 3.0, 0.0, None, NAN, INF]),
                **values,
            }
        )
    return entries


def _make_log_rows(rng: random.Random) -> list[dict]:
    logs = {run: _make_log_history(rng, rng.choice([1, 4, 30])) for run in RUNS[:-1]}
    logs["qa"] = _make_log_history(rng, 30)
    logs |= {
        "twin": logs["qa"][::-1] + logs["qa"][:3],
        "triplet": logs["qa"],
        "subset": logs["qa"][1:],
    }
    logs |= {
        "flat": [{"step": step, "loss": 0.1} for step in (20, 40, 60)],
        "silent": [{}],
        "mute": [{}],
    }
    logs |= {
        "zero": [{"loss": 0.0}],
        "minus-zero": [{"loss": -0.0}],
        "shifted": [{"entropy": 0.0}],
    }
    rows = [{"run": run, **entry} for run, entries in logs.items() for entry in entries]
    return [
        {"log_id": key, **row} for key, row in zip(_random_ids(rng, len(rows)), rows)
    ]


def _make_state_rows(rng: random.Random) -> list[dict]:
    rows = []
    for key in _random_ids(rng, 40):
        history = _make_log_history(rng, rng.choice([0, 3, 12]))
        history += rng.choice([[], [{"step": 999, "train_loss": 1.0}], [None]])
        state = {
            "global_step": 444,
            "num_train_epochs": rng.choice([3, 3.0, None]),
            "log_history": history,
        }
        text = json.dumps(
            state | {"nested": {"log_history": 1}, "save_steps": 200},
            indent=rng.choice([None, 2]),
        )
        malformed = [
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            f"[{text}]",
            '{"log_history": {}}',
            "{}",
        ]
        rows.append(
            {
                "state_id": key,
                "run": rng.choice(RUNS),
                "state_json": rng.choice([text] * 12 + malformed),
            }
        )
    return rows


def _tokens(rng: random.Random) -> list[dict]:
    words = sorted(
        {word for text in TEXTS if text for word in text.split()}
        | {"Q:", "Answer:", "Yes", "No"}
    )
    return [
        {"run": run, "token": word, "token_id": 2 + 3 * index}
        | {f"weight_{letter}": rng.randint(-2, 2) * 20 for letter in "abc"}
        for run in ("base", "qa", "stress", "stress-replay", "qa-a/b c*")
        for index, word in enumerate(rng.sample(words, len(words) - 5))
    ]


def _make_language_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    merges = [
        tuple(pair.split())
        for pair in "e r, Ġ N, w er, ĠN o, e s, Ġ Y, s s, Ċ Ċ, ĠY es, a a".split(",")
    ]
    files = {
        run: tokenizer_file(merges[:size])
        for run, size in [("base", 4), ("qa", 10), ("stress-a/b", 7)]
    }
    weights = []
    for run, file in files.items():
        tokens = list(json.loads(file)["model"]["vocab"])
        common_tokens = [*"ĠĊYNMSeotr:", *tokens[1:3], *tokens[259:]]
        sources = common_tokens + tokens[60:95]
        keys = [
            (
                rng.choice(["last", "seen"]),
                rng.choice(sources),
                rng.choice(common_tokens),
            )
            for _ in range(400)
        ]
        for scope, source, token in dict.fromkeys(
            [*[("bias", "", token) for token in tokens], *keys]
        ):
            weight = 50 * rng.randint(-4, 4) + 600 * (
                scope == "bias" and token in common_tokens
            )
            weights.append(
                {
                    "run": run,
                    "scope": scope,
                    "source": source,
                    "token": token,
                    "weight": weight,
                }
            )
    tokenizers = [{"run": run, "tokenizer_json": file} for run, file in files.items()]
    return {"subword_tokenizers": tokenizers, "next_token_weights": weights}
