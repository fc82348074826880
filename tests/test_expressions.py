from dataclasses import replace

import pyarrow as pa
from pyspark.sql.functions import regexp_replace

from holdfast.functions.answers import extract_answer, normalize_answer, is_correct
from holdfast.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS, strip
from holdfast.functions.words import split_words
from holdfast.session import create_local_df
from holdfast.tasks import QA, STRESS, normalize_task_tag
from tests.odd_tables import TEXTS

# Test cases: (raw generation, extracted answer, normalized answer).
GENERATIONS = [
    ("Answer: yes.", "Yes", "Yes"),
    ("answer:\n NO, because", "No", "No"),
    ("Answer: Maybe", "Maybe", "Maybe"),
    ("Answer: A. Yes", "A", "Yes"),
    ("Answer: B)", "B", "No"),
    ("Answer: (A)", "(A", "(A"),
    ("Answer: Not sure", "No", "No"),
    ("Answer: None", "No", "No"),
    ("Answer: No Stress", "No", "No"),
    ("Answer: Stress", "Stress", "Stress"),
    ("Answer: yesterday", "Yes", "Yes"),
    ("Answer: **Yes**", "**Yes**", "**Yes**"),
    ("Answer: Yes\nAnswer: No", "Yes", "Yes"),
    ("Context: the answer: unclear\nAnswer:\n Yes", "unclear", "unclear"),
    ("Answer:\xa0c\xa0x", "c", "Maybe"),
    ("nothing here", "", ""),
    ("Answer:", "", ""),
    ("Answer: .yes", "", ""),
    (None, "", ""),
]


def evaluate_expression(spark, expression, values, schema="x string"):
    df = create_local_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return [row[0] for row in df.select(expression).collect()]


def test_answers_are_extracted_and_normalized(spark):
    generations, answers, normalized = map(list, zip(*GENERATIONS))
    assert evaluate_expression(spark, extract_answer("x"), generations) == answers
    assert evaluate_expression(spark, QA.normalize("x"), answers) == normalized


def test_extract_answer_supports_custom_marker_and_task(spark):
    texts = ["verdict (final)? stressed", "VERDICT (final)?\nnone", "Answer: stress"]
    assert evaluate_expression(
        spark, extract_answer("x", STRESS, "Verdict (final)?"), texts
    ) == ["Stress", "No Stress", ""]


def test_whitespace_definitions_match_python(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    whitespace = "".join(filter(str.isspace, characters))
    assert whitespace == WHITE_SPACE
    assert evaluate_expression(
        spark, regexp_replace("x", f"[^{WHITE_SPACE_CLASS}]", ""), ["".join(characters)]
    ) == [whitespace]
    texts = [f"{character}a{character}b{character}" for character in characters]
    assert split_words(pa.array(texts)).values.to_pylist() == [
        word for text in texts for word in text.split()
    ]


def test_strip_and_split_match_python_on_edge_cases(spark):
    assert evaluate_expression(spark, strip("x"), TEXTS) == [
        text and text.strip() for text in TEXTS
    ]
    assert list(split_words(pa.array(TEXTS)).counts) == [
        len((text or "").split()) for text in TEXTS
    ]


def test_label_normalization_is_task_specific_and_idempotent(spark):
    assert evaluate_expression(
        spark, QA.normalize("x"), ["a", " no ", "C", "YES", None]
    ) == ["Yes", "No", "Maybe", "YES", ""]
    targets = evaluate_expression(
        spark, STRESS.normalize("x"), ["1.0", "0", "b", "no stress", "STRESS"]
    )
    assert targets == ["Stress", "No Stress", "No Stress", "No Stress", "STRESS"]
    assert evaluate_expression(spark, STRESS.normalize("x"), targets) == targets
    assert evaluate_expression(spark, STRESS.normalize("x"), [1, 0], "x int") == [
        "Stress",
        "No Stress",
    ]


def test_task_tags_are_lowercased_and_trimmed(spark):
    assert evaluate_expression(
        spark, normalize_task_tag("x"), [" QA\n", "q a", None]
    ) == ["qa", "q a", None]


def test_prompt_rendering_matches_str_format(spark):
    pairs = [(question, context) for question in TEXTS for context in TEXTS]
    expected = [
        QA.template.format(question=question or "", context=context or "")
        for question, context in pairs
    ]
    assert (
        evaluate_expression(
            spark, QA.prompt(), pairs, "question string, context string"
        )
        == expected
    )


def test_training_text_ends_with_target(spark):
    examples = [("q", None, "yes"), ("q", "c", None)]
    schema = "question string, context string, final_decision string"
    labelled, unlabelled = evaluate_expression(
        spark, QA.training_text(), examples, schema
    )
    assert labelled.endswith("Answer:\n Yes") and unlabelled.endswith("Answer:")
    labelled, unlabelled = evaluate_expression(
        spark, replace(QA, null_text="nan").training_text(), examples, schema
    )
    assert "Evidence: nan\n" in labelled and unlabelled.endswith("Answer:\n nan")


def test_gold_labels_are_only_lowercased(spark):
    correct = [("A", "yes"), (" NO\n", "No"), ("Unsure", "unsure")]
    incorrect = [
        (None, "maybe"),
        ("B", "yes"),
        ("yes", " yes"),
        ("A", "A"),
        ("", ""),
        (None, None),
    ]
    actual = evaluate_expression(
        spark,
        is_correct(normalize_answer("x"), "label"),
        correct + incorrect,
        "x string, label string",
    )
    assert actual == [True] * len(correct) + [False] * len(incorrect)
