"""Prompt templates as native expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit


def fill_template(template: str, fields: Iterable[str], null_text: str = "") -> Column:
    """``template`` with each ``{field}`` replaced by the column of that name.

    The template is cut at its placeholders once and the pieces are concatenated, so values go in
    literally: a value that itself contains ``{field}`` is not filled again. Other braces stay.
    """
    placeholder = re.compile(r"\{(" + "|".join(map(re.escape, fields)) + r")\}")
    literal, *rest = placeholder.split(template)
    pieces = [lit(literal)]
    for field, following in zip(rest[::2], rest[1::2]):
        pieces += [coalesce(col(field).cast("string"), lit(null_text)), lit(following)]
    return concat(*pieces)
