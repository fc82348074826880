"""Input validation errors and the checks that raise them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

_MAX_ERROR_EXAMPLES = 10


class InputError(ValueError):
    """The input is invalid and cannot be processed."""


class MissingColumnsError(InputError):
    """A table or file is missing a required column."""


class MalformedFileError(InputError):
    """A CSV file is empty, has an unclosed quote, has a record with more fields than its header, or is not UTF-8."""


class IncompleteFolderError(InputError):
    """An expected file in a folder is missing or empty."""


class UnknownTaskError(InputError):
    """A row is tagged with a task that is not registered."""


class UnknownFamilyError(InputError):
    """A run name has an unknown family prefix."""


class MisalignedAnswersError(InputError):
    """A run has missing, duplicate or extra answers relative to the gold examples."""


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df``, or raise if a required column is missing. Names must match exactly."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name}: missing column(s) {', '.join(missing)}"
        )
    return df


def require_empty(
    invalid_df: DataFrame, error_cls: type[InputError], message: str
) -> None:
    """Raise ``error_cls`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise error_cls(
            f"{message}: " + "; ".join(str(row.asDict()) for row in examples)
        )
