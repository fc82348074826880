"""Extract and normalize answers from raw model output for comparison with labels."""

import re
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
)

from holdfast.functions.text import (
    WHITE_SPACE_CLASS,
    normalize_text,
    null_if_empty,
    null_to_empty,
    replace_values,
)
from holdfast.tasks import QA, Task

# The text that introduces an answer, and the punctuation that ends it.
ANSWER_MARKER = "Answer:"
ANSWER_DELIMITERS = ".,;:!?)]"

_MAX_CHARACTER_BYTES = 4


def extract_answer(
    generation: Column | str, task: Task = QA, marker: str | None = ANSWER_MARKER
) -> Column:
    """Extract the token after the first case-insensitive match of ``marker``, or an empty string if there is none.

    Tokens are mapped to the task's classes by prefix match, so ``yes!`` and ``yesterday`` both
    become ``Yes``. Option letters and other tokens are returned unchanged.
    Pass ``marker=None`` for a continuation that starts directly with its answer.
    """
    text = (
        _skip_to_marker_candidate(null_to_empty(generation), marker)
        if marker
        else null_to_empty(generation)
    )
    start_pattern = f"(?iu:{re.escape(marker)})" if marker else r"\A"
    delimiters = WHITE_SPACE_CLASS + re.escape(ANSWER_DELIMITERS)
    token = regexp_extract(
        text, f"{start_pattern}[{WHITE_SPACE_CLASS}]*+([^{delimiters}]*+)", 1
    )
    for label in task.classes:
        token = regexp_replace(
            token, rf"(?is)\A{re.escape(label.split()[0])}.*", re.escape(label)
        )
    return token


def normalize_answer(prediction: Column | str, task: Task = QA) -> Column:
    """Normalize a prediction for scoring: strip, lowercase and map option letters to classes. Null becomes empty."""
    letter_to_answer = {
        letter.lower(): answer for letter, answer in zip(task.letters, task.answers)
    }
    return replace_values(normalize_text(null_to_empty(prediction)), letter_to_answer)


def is_correct(answer: Column, label: Column | str) -> Column:
    """Check whether a normalized answer equals the lowercased label. Null and empty values never match.

    The label is deliberately neither stripped nor mapped: a malformed gold label is a data quality
    issue and penalizes every run equally.
    """
    return coalesce(answer == null_if_empty(lower(label)), lit(False))


def _skip_to_marker_candidate(text: Column, marker: str) -> Column:
    """Drop the prefix of ``text`` in which the marker cannot start.

    Any match ends in a case variant of the marker's last two characters. A plain byte search for those
    is much cheaper than running a case-insensitive regex over an entire echoed prompt.
    """
    suffixes = sorted(
        {
            "".join(suffix)
            for suffix in product(*[(c.lower(), c.upper()) for c in marker[-2:]])
        }
    )
    suffix_offset = array_min(
        array(*[octet_length(substring_index(text, suffix, 1)) for suffix in suffixes])
    )
    start = greatest(suffix_offset - _MAX_CHARACTER_BYTES * len(marker), lit(1))
    return substr(text.cast("binary"), start).cast("string")
