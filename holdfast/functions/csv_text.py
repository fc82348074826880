"""Strict CSV parsing and formatting for text columns.

Spark's CSV reader silently repairs malformed files and requires all files to share a header. These
expressions validate and parse each file independently. LF or CRLF ends a record; a quoted cell may contain
line breaks and doubled quotes; a quote inside an unquoted cell is literal. Every quantifier is possessive,
so matching takes linear time and constant stack space regardless of file size.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    startswith,
    transform,
    when,
)

from holdfast.functions.text import null_to_empty

_SPECIAL_CHARS = '",\r\n\ufeff'
_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:{_QUOTED}|(?!")){_UNQUOTED}'
_EMPTY_LINES = r"(?:\r?\n)*+"
_RECORD = rf"(?!\z){_CELL}(?:,{_CELL})*+(?:(?:\r?\n)++|\z)"
_START = rf"\A\ufeff?+{_EMPTY_LINES}"


def first_line(text: Column | str) -> Column:
    """Return the first non-empty line after any byte-order mark, or an empty string if there is none."""
    return regexp_extract(
        null_to_empty(text), rf"{_START}((?:[^\r\n]++|\r(?!\n))*+)", 1
    )


def preamble(text: Column | str) -> Column:
    """Return the file's leading byte-order mark and empty lines, if any."""
    return regexp_extract(text, _START, 0)


def first_record(text: Column | str) -> Column:
    """Return the first record as parsed by :func:`records`, or an empty string if there is none."""
    return regexp_extract(text, rf"\A{_RECORD}", 0)


def records(text: Column | str) -> Column:
    """Split text with no preamble into records, keeping trailing line breaks and stopping at any unclosed quote."""
    return regexp_extract_all(text, lit(rf"\G{_RECORD}"), 0)


def split_raw_cells(record: Column | str) -> Column:
    """Split a record into cells without unquoting them."""
    return regexp_extract_all(
        concat(lit(","), record), lit(rf"\G,((?:{_QUOTED})?+{_UNQUOTED})"), 1
    )


def width(record: Column) -> Column:
    return size(split_raw_cells(record))


def line_feeds(text: Column | str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def unquote(cell: Column) -> Column:
    """Unquote a raw cell. Any text after the closing quote is preserved."""
    unescaped = replace(
        regexp_extract(cell, r'\A"((?:[^"]++|"")*+)"', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(cell, rf"\A{_QUOTED}", "")
    return when(startswith(cell, lit('"')), concat(unescaped, suffix)).otherwise(cell)


def parse_cells(record: Column | str) -> Column:
    """Parse a record into an array of unquoted values."""
    return transform(split_raw_cells(record), unquote)


def quotes_are_closed(text: Column | str) -> Column:
    """Check that ``text``, which must start at a record boundary, does not end inside a quoted cell."""
    return rlike(text, lit(rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z"))


def quote(value: Column) -> Column:
    """Format ``value`` as a CSV cell, quoting only when necessary. Null becomes an empty cell."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(
        reduce(or_, [value.contains(char) for char in _SPECIAL_CHARS]), quoted
    ).otherwise(null_to_empty(value))


def format_record(values: Column | str) -> Column:
    """Format ``values`` as a CSV record. A single empty cell is quoted because readers skip empty lines."""
    joined = array_join(transform(values, quote), ",")
    return when(
        (size(values) == 1) & (null_to_empty(get(values, 0)) == ""), '""'
    ).otherwise(joined)
