from math import exp, sqrt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import desc

from holdfast.errors import InputError, MissingColumnsError
from holdfast.models.decoding import NextTokenModel, draw, token_probabilities
from holdfast.operators.generation import GenerationSettings, generate
from holdfast.plans import inference as plans
from holdfast.queries import inference, inference_sql, inputs
from holdfast.session import create_local_df
from holdfast.sources.outputs import Output
from holdfast.sources.tables import SCHEMAS
from tests.fake_models import FAILING_CHECKPOINTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_csv_parts,
    rows,
    write_files,
)


@pytest.fixture
def examples(spark):
    test_rows = [
        (example_id, "test", "q", "c", label)
        for example_id, label in enumerate(["yes", "yes", "no", None])
    ]
    schema = "example_id bigint, split string, question string, context string, final_decision string"
    return create_local_df(spark, [*test_rows, (9, "train", "q", "c", "yes")], schema)


def test_csv_predictions_are_generated_once_and_written_in_order(
    spark, tmp_path, output, recorder
):
    write_files(
        tmp_path,
        {
            "test.csv": "note,question,context\n"
            + "".join(f'n{n},q,"a\nb"\n' for n in range(20))
        },
    )
    checkpoints = recorder.checkpoints(qa=" yes.")
    predictions = plans.generate_from_file(
        spark, f"{tmp_path}/test.csv", checkpoints, "qa", output
    )["predictions"]
    written = read_csv_parts(f"{Output(spark, output).current()}/result.csv")
    assert list(written[0]) == [
        "note",
        "question",
        "context",
        "prompt",
        "prediction",
        "raw_generation",
    ]
    assert [(row["note"], row["prediction"]) for row in written] == [
        (f"n{n}", "Yes") for n in range(20)
    ]
    assert_same_rows(
        [row.values() for row in written],
        [map(str, row) for row in predictions.collect()],
    )
    assert recorder.prompts_seen("qa") == 20


def test_rejects_invalid_generation_requests(examples, output, recorder):
    checkpoints = recorder.checkpoints(qa=" A")
    with pytest.raises(MissingColumnsError, match="context"):
        plans.generate_predictions(examples.drop("context"), checkpoints, "qa", output)
    with pytest.raises(InputError, match="absent"):
        plans.generate_predictions(examples, checkpoints, "absent", output)
    with pytest.raises(ValueError):
        GenerationSettings(do_sample=True, temperature=0)


def test_regenerating_one_run_preserves_other_runs(examples, output, recorder):
    plans.generate_runs(examples, recorder.checkpoints(base=" A", qa=" B"), output)
    results = plans.generate_runs(
        examples, recorder.checkpoints(base=None, qa=" C"), output, ["qa"]
    )["results"]
    assert rows(results.groupBy("run", "prediction").count()) == [
        ("base", "A", 4),
        ("qa", "C", 4),
    ]


def test_resume_generates_each_missing_pair_once(spark, examples, output, recorder):
    attempts = [
        (1, "base", 0, "Answer: old"),
        (2, "base", 0, ""),
        (3, "base", 0, None),
        (4, "base", 1, None),
    ]
    unmatched_rows = [(5, "base", 9, "x"), (6, "base", None, "x"), (7, "other", 0, "x")]
    schema = (
        "generation_id bigint, run string, example_id bigint, raw_generation string"
    )
    generations = create_local_df(spark, 2 * attempts + unmatched_rows, schema)
    with pytest.raises(Exception, match="made-up crash"):
        plans.resume_generation(
            examples, generations, recorder.checkpoints(base=" A", qa=None), output
        )
    expected = [
        ("base", 0, "kept", ""),
        *[("base", example_id, "generated", "A") for example_id in (1, 2, 3)],
    ]
    expected += [("qa", example_id, "generated", "B") for example_id in range(4)]
    working_checkpoints = recorder.checkpoints(base=" A", qa=" B")
    for _ in range(2):
        results = plans.resume_generation(
            examples, generations, working_checkpoints, output
        )["results"]
        assert rows(results.drop("raw_generation")) == expected
        assert (recorder.prompts_seen("base"), recorder.prompts_seen("qa")) == (3, 4)


def test_resume_retries_failed_calls(spark, examples, output, recorder):
    empty_generations = create_local_df(spark, [], SCHEMAS["generations"])
    outputs = plans.resume_generation(
        examples, empty_generations, FAILING_CHECKPOINTS, output
    )
    assert outputs["results"].isEmpty() and rows(outputs["failed"]) == [
        ("qa", example_id) for example_id in range(4)
    ]
    outputs = plans.resume_generation(
        examples, empty_generations, recorder.checkpoints(qa=" A"), output
    )
    assert outputs["results"].count() == 4 and outputs["failed"].isEmpty()


@pytest.mark.parametrize("job", ["resume", "evaluate"])
def test_restart_after_crash_reprocesses_at_most_one_chunk(
    spark, output, recorder, job
):
    examples_df = spark.range(400).selectExpr(
        "id example_id", "'q' question", "'c' context", "'yes' final_decision"
    )

    def run_job(checkpoints):
        if job == "resume":
            empty_generations = create_local_df(spark, [], SCHEMAS["generations"])
            return plans.resume_generation(
                examples_df, empty_generations, checkpoints, output
            )["results"].count()
        families = create_local_df(spark, [], SCHEMAS["run_families"])
        return (
            plans.evaluate_checkpoints(
                examples_df, checkpoints, families, output, "0101"
            )["scores"]
            .first()
            .n_correct
        )

    with pytest.raises(Exception, match="made-up crash"):
        run_job(recorder.checkpoints(qa=" A", crash_after=330, calls_per_commit=100))
    n_prompts_before = recorder.prompts_seen("qa")
    assert (
        run_job(recorder.checkpoints(qa=" A")) == 400
        and recorder.prompts_seen("qa") - n_prompts_before <= 125
    )


def test_evaluation_regenerates_stale_or_failed_results(
    spark, examples, output, recorder
):
    families = create_local_df(spark, [], SCHEMAS["run_families"])

    def evaluate(test_df, checkpoints, **options):
        outputs = plans.evaluate_checkpoints(
            test_df, checkpoints, families, output, "0101", **options
        )
        return (
            outputs["scores"].first().n_correct,
            outputs["failed"].count(),
            recorder.prompts_seen("qa"),
        )

    assert evaluate(examples.where("example_id > 0"), FAILING_CHECKPOINTS) == (0, 3, 0)
    assert evaluate(
        examples.where("example_id > 0"), recorder.checkpoints(qa=" A")
    ) == (1, 0, 3)
    assert evaluate(examples, recorder.checkpoints(qa=" A")) == (2, 0, 7)
    single_token_settings = GenerationSettings(max_new_tokens=1)
    assert evaluate(
        examples, recorder.checkpoints(qa=" B"), settings=single_token_settings
    ) == (1, 0, 11)
    assert len(list(Path(output).glob("0101/_superseded/*/result_qa.csv"))) == 3


def test_csv_predictions_preserve_input_columns(spark, tmp_path, output, recorder):
    header = "example_id,run,row_no,split,prediction,question,context,run"
    write_files(
        tmp_path,
        {
            "test.csv": f'{header}\r\nPM-1,x,7,train,old,q,"a\r\nb",y\r\n',
            "none.csv": header,
        },
    )
    checkpoints = recorder.checkpoints(qa=" A")
    columns = [*header.split(","), "prompt", "raw_generation"]
    predictions = plans.generate_from_file(
        spark, f"{tmp_path}/test.csv", checkpoints, "qa", output
    )["predictions"]
    assert predictions.columns == columns and predictions.first()[:8] == (
        "PM-1",
        "x",
        "7",
        "train",
        "A",
        "q",
        "a\r\nb",
        "y",
    )
    plans.generate_from_file(spark, f"{tmp_path}/none.csv", checkpoints, "qa", output)
    assert (
        Path(Output(spark, output).current(), "result.csv").read_text()
        == ",".join(columns) + "\n"
    )


def test_restarted_evaluation_skips_completed_runs(spark, examples, output, recorder):
    families = create_local_df(
        spark, [("qa", "base")], "family string, parent_run string"
    )
    with pytest.raises(Exception, match="made-up crash"):
        plans.evaluate_checkpoints(
            examples, recorder.checkpoints(base=" A", qa=None), families, output, "0101"
        )
    outputs = plans.evaluate_checkpoints(
        examples, recorder.checkpoints(base=None, qa=" no"), families, output, "0101"
    )
    assert rows(outputs["scores"]) == [
        ("base", 4, 2, 0.5, None, None),
        ("qa", 4, 1, 0.25, "base", 0.5),
    ]
    assert (recorder.prompts_seen("base"), recorder.prompts_seen("qa")) == (4, 4)
    assert [
        row["example_id"]
        for row in read_csv_parts(f"{output}/0101/result_from_server/result_qa.csv")
    ] == list("0123")


def reference_top_p_probabilities(scores):
    weights = [exp((score - max(scores)) / 100 / 0.7) for score in scores]
    nucleus_weights = [0.0] * 3
    for letter_index in sorted(range(3), key=lambda index: -scores[index]):
        if sum(nucleus_weights) < 0.9 * sum(weights):
            nucleus_weights[letter_index] = weights[letter_index]
    return [weight / sum(nucleus_weights) for weight in nucleus_weights]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_sampled_letters_follow_top_p_probabilities(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = (
        connect_duckdb(data_dir)
        .execute(f"WITH {inference_sql.GENERATED} FROM sums")
        .fetchall()
    )
    samples = rows(inference.sampled_generation(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in samples],
        [(*row[:2], *reference_top_p_probabilities(row[2:])) for row in scores],
    )
    for run in {row[0] for row in samples}:
        for index, letter in enumerate("ABC", 2):
            trials = [
                (row[index], row[5] == letter) for row in samples if row[0] == run
            ]
            assert not any(
                is_sampled and probability == 0 for probability, is_sampled in trials
            )
            std_dev = sqrt(
                sum(probability * (1 - probability) for probability, _ in trials)
            )
            assert (
                abs(sum(is_sampled - probability for probability, is_sampled in trials))
                <= 4 * std_dev + 1
            )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, sample_dir):
    examples = inputs.read_questions(spark, sample_dir)
    checkpoints = inputs.checkpoints(spark, sample_dir)

    def sample_answers(df, seed):
        return rows(
            generate(
                df, checkpoints, ["base"], GenerationSettings(do_sample=True, seed=seed)
            )
        )

    assert sample_answers(examples, 1) == sample_answers(
        examples.orderBy(desc("example_id")).repartition(5), 1
    )
    assert sample_answers(examples, 1) != sample_answers(examples, 2)


def test_ties_are_broken_by_lowest_token_index():
    logits = np.array([[1.0, 1.0, 1.0, 1.0], [0.0, 5000.0, 5000.0, -np.inf]])
    assert token_probabilities(logits, GenerationSettings()).tolist() == [
        [1, 0, 0, 0],
        [0, 1, 0, 0],
    ]
    top_p_probabilities = token_probabilities(
        logits, GenerationSettings(do_sample=True, top_p=0.5)
    )
    assert top_p_probabilities.tolist() == [[0.5, 0.5, 0, 0], [0, 1, 0, 0]]


def test_samples_are_independent_across_steps():
    uniform_probs = np.full((4000, 2), 0.5)
    seeds = np.arange(-2000, 2000)
    assert np.mean(
        draw(uniform_probs, seeds, 0) == draw(uniform_probs, seeds, 1)
    ) == pytest.approx(0.5, abs=0.04)


class CountdownModel(NextTokenModel):
    end_of_text_id = 0

    def encode(self, prompt):
        return [int(prompt)]

    def decode(self, ids):
        return "".join(str(token_id) for token_id in ids if token_id)

    def candidates(self, histories):
        return np.array([[9, history[-1] - 1] for history in histories]), np.tile(
            [0.0, 1.0], (len(histories), 1)
        )


def test_decoding_stops_at_end_of_text_or_token_limit():
    assert CountdownModel()(
        ["1", "3", "8"], GenerationSettings(max_new_tokens=4), [0, 0, 0]
    ) == ["", "21", "7654"]
