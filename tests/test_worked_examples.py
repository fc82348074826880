"""Query tests on a synthetic experiment small enough to calculate every expected value by hand."""

import pytest

from holdfast.queries.catalog import QUERIES
from tests.odd_tables import NAN, write_tables
from tests.support import assert_same_rows

GOLD = ["yes", "no", "maybe", "YES", None]
# Predictions per run for examples 0-4 ("-" means missing). Correct IDs: base 0; qa 0, 1, 2; stress 3; replay 0, 1, 3.
ANSWERS = {
    ("0101", "base"): ["b", "-", "x", "b", "-"],
    ("0202", "base"): ["A", "a", "X", "-", "-"],
    ("0202", "qa"): [" yes ", "B", "c", "no", "yes"],
    ("0202", "stress"): ["no", "", "stress", "a", "-"],
    ("0202", "stress-replay"): ["a", "b", "a", "a", "-"],
}
# (step, epoch, loss, num_tokens, eval_loss). Step 40 is logged again after a restart, and step 60 is missing.
QA_LOG = [
    (10, 0.25, None, None, 3.0),
    (20, 0.5, 4.0, 100.0, None),
    (40, 1.0, 9.0, 999.0, None),
    (40, 1.0, 2.0, 200.0, None),
    (40, 1.0, None, None, 2.5),
    (80, 2.0, 1.0, 450.0, None),
    (100, 2.5, NAN, 500.0, None),
    (100, 2.5, None, None, 2.75),
]

EXPECTED = {
    "train_eval_gap": [
        ("qa", 10, 3.0, None, None, None, False),
        ("qa", 40, 2.5, 40, 2.0, 0.5, False),
        ("qa", 100, 2.75, 80, 1.0, 1.75, True),
    ],
    "epoch_summary": [
        ("qa", 1, 2, 20, 40, 3.0, 2.0, 200.0, 200.0),
        ("qa", 2, 1, 80, 80, 1.0, 1.0, 450.0, 250.0),
    ],
    "fit_loss_curves": [("qa", 3, 80, 80.0, -1.0, 0.5)],
    "log_continuity_audit": [
        ("qa", 8, 1, 100, 1, 1),
        ("copy", 2, 0, 5, 1, None),
        ("stress", 1, 0, 5, 0, None),
        ("more", 2, 0, 6, 0, None),
    ],
    "duplicate_run_logs": [("copy", "copy", 2, 1), ("stress", "copy", 2, 1)],
    "forgetting_transitions": [
        ("qa", "base", 1, 0, 2, 2, 0.0, 2**0.5),
        ("stress", "qa", 0, 3, 1, 1, 1.0, -1.0),
        ("stress-replay", "qa", 2, 1, 1, 1, 1 / 3, 0.0),
    ],
    "replay_benefit": [("stress-replay", "stress", "qa", 3, 1, 3, 2, 1.0)],
    "ancestor_retention": [
        ("qa", "base", 1, 3, 1, 1, 3.0),
        ("stress", "qa", 1, 1, 3, 0, 1 / 3),
        ("stress", "base", 2, 1, 1, 0, 1.0),
        ("stress-replay", "qa", 1, 3, 3, 2, 1.0),
        ("stress-replay", "base", 2, 3, 1, 1, 3.0),
    ],
    "most_forgotten_examples": [
        (2, 1, "q2", "maybe", 2, 2),
        (1, 2, "q1", "no", 2, 1),
        (0, 3, "q0", "yes", 3, 1),
    ],
    "rerun_drift": [("base", "0202", "0101", 2, 1, 1, 1, 0.5)],
    "experiment_leaderboard": [
        ("qa", 1, 0.6, 0.4, 104, NAN, 2.75),
        ("stress-replay", 1, 0.6, 0.4, None, None, None),
        ("base", 3, 0.2, 0.4, None, None, None),
        ("stress", 3, 0.2, 0.4, None, 7.0, None),
    ],
}
EXPECTED_FOR_STRESS = {
    "confusion_matrix": [
        ("yes", "no", 1, 0.5),
        ("yes", "yes", 1, 0.5),
        ("no", "unanswered", 1, 1.0),
        ("maybe", "other", 1, 1.0),
        ("other", "unanswered", 1, 1.0),
    ],
    "class_retention": [
        ("yes", 2, 1, 1, 1.0, 0.5, 2 / 3, "qa", 1.0),
        ("no", 1, 1, 0, 0.0, 0.0, 0.0, "qa", 0.0),
        ("maybe", 1, 0, 0, None, 0.0, 0.0, "qa", 0.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    predictions = [
        {"batch": batch, "run": run, "example_id": example_id, "prediction": prediction}
        for (batch, run), run_predictions in ANSWERS.items()
        for example_id, prediction in enumerate(run_predictions)
        if prediction != "-"
    ]
    logs = [
        {
            "run": "qa",
            **dict(zip(["step", "epoch", "loss", "num_tokens", "eval_loss"], row)),
        }
        for row in QA_LOG
    ]
    short_run_steps = [
        ("stress", 5),
        ("copy", 5),
        ("copy", 5),
        ("more", 5),
        ("more", 6),
    ]
    logs += [{"run": run, "step": step, "loss": 7.0} for run, step in short_run_steps]
    logs = [{"log_id": log_id, **row} for log_id, row in enumerate(logs)]
    examples = [
        {
            "example_id": n,
            "split": "test",
            "question": f"q{n}",
            "final_decision": GOLD[n],
        }
        for n in range(5)
    ]
    tables = {
        "qa_examples": [
            *examples,
            {"example_id": 9, "split": "train", "final_decision": "no"},
        ],
        "predictions": [
            {"prediction_id": prediction_id, **row}
            for prediction_id, row in enumerate(predictions)
        ],
        "run_families": [
            {"family": "qa", "parent_run": "base"},
            {"family": "stress", "parent_run": "qa"},
        ],
        "trainer_logs": [*logs, logs[1]],
        "train_runs": [{"run": "qa", "global_steps": 104, "logging_steps": 20}],
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder).collect(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_FOR_STRESS)
def test_breakdown_returns_expected_rows_for_stress_run(spark, folder, name):
    stress_df = QUERIES[name](spark, folder).where("run = 'stress'").drop("run")
    assert_same_rows(stress_df.collect(), EXPECTED_FOR_STRESS[name])
