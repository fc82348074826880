"""White-space handling with the same definition of white space as Python's ``str.strip``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    try_element_at,
)

# Unicode white space plus the separators U+001C to U+001F, as characters and as a regex class body.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column | str) -> Column:
    """``text`` without white space at either end; ``trim`` would remove plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """``text`` stripped and lower-cased."""
    return lower(strip(text))


def null_to_empty(text: Column | str) -> Column:
    """``text``, with null as the empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """``text``, with the empty string as null."""
    return nullif(text, lit(""))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """The replacement for the whole of ``text`` if there is one, otherwise ``text``."""
    if not replacements:
        return text
    table = create_map(*[lit(word) for pair in replacements.items() for word in pair])
    return coalesce(try_element_at(table, text), text)
