"""Preserve JSON value types that Spark's parser would otherwise lose.

Trainers write ``NaN`` and ``Infinity`` as unquoted numbers. Spark parses them, but when returned as text they are
indistinguishable from the strings ``"NaN"`` and ``"Infinity"``, as is ``12`` from ``"12"``. These expressions escape
either the numbers or the strings before parsing. Every quantifier is possessive, so matching takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    from_json,
    lit,
    map_filter,
    regexp_replace,
    struct,
    substr,
    transform_values,
    when,
)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}\s*+:)*+)"'
_NON_FINITE = "NaN|[+-]?Infinity|[+-]INF"


def escape_non_finite(text: Column, sentinel: str) -> Column:
    """Wrap each unquoted non-finite number in an object keyed by ``sentinel``, which must not occur in ``text``.

    Objects and numbers are valid in exactly the same positions, so malformed JSON stays malformed.
    """
    pattern = (
        rf'\G((?:[^"NI+-]++|"{_STRING_BODY}|(?!{_NON_FINITE})[NI+-])*+)({_NON_FINITE})'
    )
    escaped = regexp_replace(text, pattern, f'$1{{"{sentinel}":"$2"}}')
    return when(
        text.contains("NaN") | text.contains("Infinity") | text.contains("INF"), escaped
    ).otherwise(text)


def unescape_non_finite(text: Column, sentinel: str) -> Column:
    """Reverse :func:`escape_non_finite` on any JSON fragment returned by the parser."""
    return when(
        text.contains(sentinel),
        regexp_replace(text, rf'\{{"{sentinel}":"([^"]++)"\}}', "$1"),
    ).otherwise(text)


def escape_array_strings(text: Column, sentinel: str) -> Column:
    """Wrap each string in an array in an object keyed by ``sentinel``, which must not occur in ``text``.

    Otherwise the parser returns these elements unquoted, and they could be mistaken for other JSON types.
    """
    element_pattern = rf'"{_STRING_BODY}\s*+[,\]]'
    pattern = rf'\G((?:[^"\[,]++|"{_STRING_BODY}|[\[,]\s*+(?!{element_pattern}))*+[\[,]\s*+)("{_STRING_BODY})'
    return regexp_replace(text, pattern, f'$1{{"{sentinel}":$2}}')


def unescape_array_strings(text: Column, sentinel: str) -> Column:
    """Reverse :func:`escape_array_strings` on any JSON fragment returned by the parser."""
    unescaped = regexp_replace(text, rf'\{{"{sentinel}":("{_STRING_BODY})\}}', "$1")
    return when(text.contains(sentinel), unescaped).otherwise(text)


def prefix_string_values(text: Column | str) -> Column:
    """Prefix every JSON string value with ``s`` so that it cannot be mistaken for a number."""
    return regexp_replace(text, f"{_UP_TO_STRING_VALUE}({_STRING_BODY})", '$1"s$2')


def parse_typed_fields(text: Column | str) -> Column:
    """Parse a JSON object into a map from field name to a struct of the value's ``kind`` and ``text``.

    The kinds are ``number`` (including unquoted non-finite values), ``string``, ``boolean``, ``array`` and ``object``.
    Null fields are omitted, and non-object input yields an empty map.
    """

    def to_typed_value(_: Column, value: Column) -> Column:
        is_string, is_array, is_object = (value.startswith(prefix) for prefix in "s[{")
        kind = (
            when(is_string, "string").when(is_array, "array").when(is_object, "object")
        )
        kind = kind.when(value.isin("true", "false"), "boolean").otherwise("number")
        unprefixed = regexp_replace(
            value, f"{_UP_TO_STRING_VALUE}s?({_STRING_BODY})", '$1"$2'
        )
        value_text = when(is_string, substr(value, lit(2))).when(
            is_array | is_object, unprefixed
        )
        # Strip the quotes that the parser adds around non-finite numbers.
        return struct(
            kind.alias("kind"),
            value_text.otherwise(btrim(value, lit('"'))).alias("text"),
        )

    fields = coalesce(
        from_json(prefix_string_values(text), "map<string, string>"), create_map()
    )
    return transform_values(
        map_filter(fields, lambda _, value: value.isNotNull()), to_typed_value
    )
