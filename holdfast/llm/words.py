"""Find word boundaries in a batch of texts, using bounded-size chunks regardless of text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class TextChunk(NamedTuple):
    """A contiguous byte range of the texts, with the start offset, end offset and row index of each word.

    The first ``n_words`` words and ``n_bytes`` bytes belong to this chunk. The rest are lookahead
    into the next chunk, for operations that span several words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    offset: int
    n_words: int
    n_bytes: int


def iter_text_chunks(
    data: np.ndarray,
    text_offsets: np.ndarray,
    separators: bytes,
    chunk_size: int,
    ahead: int,
) -> Iterator[TextChunk]:
    """Split the texts in ``data``, delimited by ``text_offsets``, into chunks of ``chunk_size`` bytes extended to a word end.

    Words are delimited by ``separators`` and text boundaries. Each chunk includes up to ``ahead`` words of lookahead.
    """
    separator_pattern, word_pattern = (
        pattern % re.escape(separators) for pattern in (b"[%s]*+", b"[^%s]*+")
    )
    tail_regex = re.compile(
        b"(%s)(?:%s%s){%d}" % (word_pattern, separator_pattern, word_pattern, ahead)
    )
    word_byte_table = bytes(byte not in separators for byte in range(256))
    offset = 0
    while offset < len(data):
        target_end = min(offset + chunk_size, len(data))
        first_row = np.searchsorted(text_offsets, offset, side="right") - 1
        end_row = np.searchsorted(text_offsets, target_end)
        tail_match = tail_regex.match(data.data, target_end, text_offsets[end_row])
        chunk = data[offset : tail_match.end()]
        clipped_offsets = text_offsets[first_row : end_row + 1].clip(
            offset, tail_match.end()
        )
        in_word = np.pad(
            np.frombuffer(chunk.tobytes().translate(word_byte_table), bool), 1
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[clipped_offsets - offset] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        rows = np.repeat(
            np.arange(first_row, end_row),
            np.diff(np.searchsorted(starts, clipped_offsets - offset)),
        )
        n_bytes = tail_match.end(1) - offset
        yield TextChunk(
            chunk,
            starts,
            ends,
            rows,
            offset,
            int(np.searchsorted(starts, n_bytes)),
            n_bytes,
        )
        offset += n_bytes
