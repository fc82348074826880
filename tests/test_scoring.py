from collections import Counter, defaultdict
from math import log, sqrt

import numpy as np
import pytest

from holdfast.errors import (
    MisalignedAnswersError,
    MissingColumnsError,
    UnknownFamilyError,
)
from holdfast.operators import agreement, forgetting, lineage, profiles, scoring, skew
from holdfast.plans.scoring import AnswerStore, score_generations, score_result_folder
from holdfast.queries import forgetting as forgetting_queries
from holdfast.queries import forgetting_sql, inputs, scoring_sql
from holdfast.queries import scoring as scoring_queries
from holdfast.session import create_local_df
from holdfast.sources.outputs import Output
from holdfast.sources.tables import SCHEMAS, read_table
from tests.odd_tables import BATCHES
from tests.support import (
    assert_matches_sql,
    data_dir,
    connect_duckdb,
    rows,
    write_files,
)

GENERATIONS_SCHEMA = (
    "generation_id bigint, run string, example_id bigint, raw_generation string"
)


@pytest.fixture
def families(spark):
    return create_local_df(
        spark, [("qa", "base"), ("stress", "qa")], SCHEMAS["run_families"]
    )


@pytest.fixture
def gold_examples(spark):
    labels = list(enumerate(["yes", "no", "maybe", "yes"]))
    return create_local_df(spark, labels, "example_id bigint, final_decision string")


def test_score_generations_reports_misaligned_ids_and_raises_in_strict_mode(
    spark, gold_examples, families, output
):
    aligned_rows = [
        (key, "qa", key, f"Answer: {letter}") for key, letter in enumerate("ABCB")
    ]
    attempts = [(0, "Answer: A"), (0, None), (1, "Answer: no"), (None, "")]
    misaligned_rows = [
        (index, "stress", *attempt) for index, attempt in enumerate(attempts, 10)
    ]
    generations = create_local_df(
        spark, 2 * aligned_rows + misaligned_rows, GENERATIONS_SCHEMA
    )
    outputs = score_generations(generations, gold_examples, families, output)
    assert rows(outputs["scores"]) == [
        ("qa", 4, 3, 0.75, "base", None),
        ("stress", 4, 1, 0.25, "qa", 0.25 / 0.75),
    ]
    coverage = rows(outputs["coverage"], "run", "n_missing", "n_extra", "n_repeated")
    assert coverage == [("qa", 0, 0, 0), ("stress", 2, 1, 1)]

    published = Output(spark, output).current()
    with pytest.raises(MisalignedAnswersError, match="stress"):
        score_generations(generations, gold_examples, families, output, strict=True)
    assert Output(spark, output).current() == published
    score_generations(
        generations.where("run = 'qa'"), gold_examples, families, output, strict=True
    )
    with pytest.raises(MissingColumnsError, match="raw_generation"):
        score_generations(
            generations.drop("raw_generation"), gold_examples, families, output
        )


@pytest.mark.parametrize("ids", [[0, 1, 2], [0, 1, 2, 3, 7], [0, 1, 2, 3, 3]])
def test_strict_alignment_rejects_missing_extra_and_duplicate_ids(
    spark, gold_examples, ids
):
    def make_predictions(example_ids):
        data = [(index, "qa", key, "A") for index, key in enumerate(example_ids)]
        return create_local_df(
            spark,
            data,
            "prediction_id bigint, run string, example_id bigint, prediction string",
        )

    assert (
        scoring.align_with_gold(
            make_predictions(range(4)), scoring.get_gold_set(gold_examples), strict=True
        ).count()
        == 4
    )
    with pytest.raises(MisalignedAnswersError):
        scoring.align_with_gold(
            make_predictions(ids), scoring.get_gold_set(gold_examples), strict=True
        )


@pytest.mark.parametrize("id_type", ["bigint", "int"])
@pytest.mark.parametrize("crowded", [0, 1.25, 1000])
def test_alignment_handles_null_keys_and_duplicates_at_any_skew_threshold(
    spark, monkeypatch, crowded, id_type
):
    monkeypatch.setattr(skew, "_CROWDED", crowded)
    labels = [(0, "yes"), (1, "no"), (1, "no"), (2, None), (None, "yes")]
    gold = create_local_df(spark, labels, f"example_id {id_type}, label string")
    hot_key_rows = [
        (1, "qa", 0, "B"),
        (2, "qa", 0, "A"),
        (2, "qa", 0, "A"),
        (None, "qa", 0, "C"),
        (1, "qa", 0, "C"),
    ]
    other_rows = [
        (3, "qa", 1, "B"),
        (4, "qa", 1, None),
        (5, "qa", 7, ""),
        (6, "qa", None, "A"),
        (7, None, 0, "A"),
    ]
    schema = "prediction_id bigint, run string, example_id bigint, prediction string"
    predictions = create_local_df(
        spark,
        [*hot_key_rows, *other_rows, (8, "idle", None, "A"), (None, "qa", 2, "A")],
        schema,
    )
    assert Counter(
        map(tuple, scoring.align_with_gold(predictions, gold).collect())
    ) == Counter(
        [
            ("qa", 0, "paired", "A", "yes", 4, True),
            *2 * [("qa", 1, "paired", None, "no", 2, False)],
            ("qa", 2, "paired", None, None, 1, False),
            ("qa", None, "missing", None, "yes", 0, False),
            ("qa", 7, "extra", "", None, 1, False),
            (None, 0, "extra", "A", None, 1, False),
            *[
                (run, key, "missing", None, label, 0, False)
                for run in ("idle", None)
                for key, label in labels
            ],
        ]
    )
    assert scoring.align_with_gold(predictions.limit(0), gold).isEmpty()


@pytest.mark.parametrize("max_rows, run_type", [(4, "bigint"), (3, "string")])
def test_alignment_shuffles_hashed_run_names_only_within_broadcast_limit(
    spark, monkeypatch, max_rows, run_type
):
    shuffle_inputs = []
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(
        scoring,
        "in_shards",
        lambda df, key: shuffle_inputs.append(df) or skew.in_shards(df, key),
    )
    gold = create_local_df(spark, [(0, "yes")], "example_id bigint, label string")
    data = [
        (1, "qa", 0, "B"),
        *2 * [(2, "qa", 0, "A")],
        (3, "", 7, ""),
        (4, None, 0, "A"),
        (5, "QA", None, None),
    ]
    predictions = create_local_df(
        spark,
        data,
        "prediction_id bigint, run string, example_id bigint, prediction string",
    )
    assert Counter(
        map(tuple, scoring.align_with_gold(predictions, gold).collect())
    ) == Counter(
        [
            ("qa", 0, "paired", "A", "yes", 2, True),
            ("", 7, "extra", "", None, 1, False),
            (None, 0, "extra", "A", None, 1, False),
            *[(run, 0, "missing", None, "yes", 0, False) for run in ("", None, "QA")],
        ]
    )
    assert [dict(df.dtypes)["run"] for df in shuffle_inputs] == [run_type]


def test_files_without_ids_are_scored_by_position(spark, tmp_path, families, output):
    files = {
        "gold.csv": 'question,final_decision\n"a\nb",yes\nq,no\nq,maybe\nq,yes\nq,\n',
        "0101/result_from_server/result_qa.csv": "prompt,prediction\np,A\np,B\np,c\np,Yes\np,\n",
        "0101/result_from_server/result_stress-1.csv": 'prediction,raw\nA,"x\ny"\nNO,x\n,x\nB,x\nB,x\n',
        "0101/result_from_server/result_stress.csv": "prediction\nA\n",
        "0101/result_from_server/result_stress-2.csv": "prediction\n",
        "0202/result_from_server/result_qa.csv": "prediction\nA\n",
    }
    root = write_files(tmp_path / "results", files)
    outputs = score_result_folder(
        spark, f"{root}/gold.csv", root, families, output, "0101"
    )
    assert rows(outputs["scores"]) == [
        ("0101", "qa", 5, 5, 4, 0.8, "base", None),
        ("0101", "stress", 1, 5, None, None, "qa", None),
        ("0101", "stress-1", 5, 5, 2, 0.4, "qa", 0.5),
        ("0101", "stress-2", 0, 5, None, None, "qa", None),
    ]
    assert rows(outputs["refused"]) == [
        ("0101", "stress", 1, 5),
        ("0101", "stress-2", 0, 5),
    ]
    assert rows(outputs["label_counts"]) == [("maybe", 1), ("no", 1), ("yes", 2)]
    assert ("0101", "qa", "Yes", 2) in rows(outputs["prediction_counts"])
    assert (
        score_result_folder(spark, f"{root}/gold.csv", root, families, output)[
            "scores"
        ].count()
        == 5
    )


def test_batch_upserts_are_order_independent_and_survive_restarts(
    spark, odd, odd_dir, output
):
    predictions = inputs.read_predictions(spark, odd_dir)
    for batch in [*reversed(BATCHES), BATCHES[1]]:
        AnswerStore(spark, output).merge(predictions, [batch])
    failing_df = predictions.selectExpr(
        "* EXCEPT (prediction)", "string(raise_error('made-up crash')) AS prediction"
    )
    with pytest.raises(Exception, match="made-up crash"):
        AnswerStore(spark, output).merge(failing_df)
    store = AnswerStore(spark, output)
    assert_matches_sql(store.answers.read(), scoring_sql.UPSERT_RESULT_BATCHES, odd_dir)
    null_key_ids = {
        (row["prediction_id"],)
        for row in odd["predictions"]
        if row["example_id"] is None
    }
    assert rows(store.quarantine.read(), "prediction_id") == sorted(null_key_ids)


def test_strict_lineage_error_names_unknown_family(spark, families):
    runs = create_local_df(
        spark, [("qa-1", True), ("Stress-old", False)], "run string, scored boolean"
    )
    with pytest.raises(UnknownFamilyError, match="'Stress'"):
        lineage.build_run_lineage(runs, families, strict=True)


def test_lineage_join_fallback_matches_sql(spark, odd_dir):
    runs = lineage.get_known_runs(
        inputs.read_predictions(spark, odd_dir),
        read_table(spark, odd_dir, "train_runs"),
    )
    chains = lineage.build_lineage_chains(
        runs, inputs.read_families(spark, odd_dir), max_in_map=0
    )
    assert_matches_sql(chains, scoring_sql.LINEAGE_CHAIN, odd_dir)


@pytest.mark.parametrize("length", [150, 400])
def test_lineage_fully_traverses_long_cycle(spark, length):
    cyclic_families = create_local_df(
        spark,
        [(f"f{n}", f"f{(n + 1) % length}") for n in range(length)],
        SCHEMAS["run_families"],
    )
    (chain,) = lineage.build_lineage_chains(
        create_local_df(spark, [("f0",)], "run string"), cyclic_families
    ).collect()
    assert (chain.chain, chain.ending) == ([f"f{n}" for n in range(length)], "cycle")


def test_agreement_is_independent_of_block_size(spark, odd_dir):
    graded = inputs.load_graded_answers(
        spark, odd_dir, inputs.read_gold(spark, odd_dir)
    )
    agreement_df = agreement.run_agreement(
        graded, runs_per_block=3, examples_per_block=2
    )
    assert_matches_sql(agreement_df, forgetting_sql.RUN_AGREEMENT, odd_dir)


def test_retention_interval_matches_example_level_bootstrap(spark):
    schema = "run string, parent_run string, n_kept bigint, n_forgotten bigint, n_gained bigint, n_never bigint"
    data = [
        ("a", "p", 120, 60, 20, 100),
        ("copy", "p", 1, 0, 0, 9),
        ("orphan", "p", 0, 0, 5, 5),
    ]
    typical_row, copy_row = rows(
        forgetting.compute_retention_interval(create_local_df(spark, data, schema))
    )
    pairs = np.repeat([[1, 1], [0, 1], [1, 0], [0, 0]], data[0][2:], axis=0)
    run_correct, parent_correct = (
        np.random.default_rng(0).choice(pairs, (5000, len(pairs))).sum(1).T
    )
    assert typical_row[2:] == pytest.approx(
        (140 / 180, *np.quantile(run_correct / parent_correct, [0.025, 0.975])),
        abs=0.01,
    )
    assert copy_row[2:] == (1, 1, 1)


def test_retention_intervals_are_close_to_normal_approximation(spark):
    folder = data_dir("sf0.1")
    intervals = {
        row.run: row
        for row in forgetting_queries.bootstrap_retention_interval(
            spark, folder
        ).collect()
    }
    transitions = [
        row
        for row in connect_duckdb(folder)
        .execute(forgetting_sql.FORGETTING_TRANSITIONS)
        .fetchall()
        if row[2] + row[3]
    ]
    assert len(intervals) == len(transitions)
    for run, _, retained, forgotten, gained, *_ in transitions:
        run_correct, parent_correct, changed, interval = (
            retained + gained,
            retained + forgotten,
            forgotten + gained,
            intervals[run],
        )
        assert (
            interval.retention == run_correct / parent_correct
            and interval.low <= interval.high
        )
        if min(run_correct, parent_correct, changed) >= 50:
            z_scores = [
                log(bound / interval.retention)
                / sqrt(changed / (run_correct * parent_correct))
                for bound in interval[3:]
            ]
            assert z_scores == pytest.approx([-1.96, 1.96], abs=0.4)


def test_finds_frequent_invalid_answers_in_long_tailed_data(spark):
    invalid_expr = "CASE WHEN id % 50 = 7 THEN ' Often' WHEN id % 110 = 1 THEN 'seldom' ELSE concat('stray', id) END"
    prediction_expr = f"explode(array({invalid_expr}, 'A', ' ', NULL)) AS prediction"
    predictions = spark.range(200_000).selectExpr("'qa' AS run", prediction_expr)
    ((run, answer, count, n_invalid),) = rows(
        profiles.find_frequent_invalid_answers(predictions)
    )
    assert (run, answer, n_invalid) == ("qa", "often", 200_000) and abs(
        count - 4000
    ) <= 500


def test_coverage_estimate_is_independent_of_duplicates_and_partitioning(
    spark, gold_examples
):
    answers = spark.range(100_000).selectExpr("'qa' AS run", "id AS example_id")
    variants = [
        answers,
        answers.union(answers),
        answers.coalesce(1),
        answers.repartition(13),
    ]
    (estimate,) = {
        profiles.estimate_coverage(df, gold_examples).first().approx_examples
        for df in variants
    }
    assert estimate == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_sketches_agree_with_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    invalid_counts = defaultdict(Counter)
    example_ids_by_run = defaultdict(list)
    for row in inputs.read_predictions(spark, folder).collect():
        example_ids_by_run[row.run].append(row.example_id)
        if (answer := (row.prediction or "").strip().lower()) not in (
            "",
            "a",
            "b",
            "c",
            "yes",
            "no",
            "maybe",
        ):
            invalid_counts[row.run][answer] += 1

    reported = {
        row[:2]: row[2:]
        for row in rows(scoring_queries.approx_frequent_stray_answers(spark, folder))
    }
    for (run, answer), (count, total) in reported.items():
        assert total == invalid_counts[run].total() and invalid_counts[run][
            answer
        ] >= 0.01 * total >= abs(count - invalid_counts[run][answer])
    for run, counts in invalid_counts.items():
        assert all(
            (run, answer) in reported
            for answer, n in counts.items()
            if n >= 0.02 * counts.total()
        )

    coverage = rows(scoring_queries.approx_run_coverage(spark, folder))
    assert len(coverage) == len(example_ids_by_run)
    for run, n_rows, n_gold, estimate, coverage_ratio in coverage:
        assert (n_rows, coverage_ratio) == (
            len(example_ids_by_run[run]),
            estimate / n_gold,
        )
        assert estimate == pytest.approx(
            len(set(example_ids_by_run[run]) - {None}), rel=0.05, abs=2
        )
