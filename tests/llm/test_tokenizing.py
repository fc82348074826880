import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from holdfast.errors import InputError
from holdfast.llm.bpe import GAP, BytePairCodec, MergeTable
from holdfast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from holdfast.llm.tokenizing import ID, FileTokenizer, unpack_ids, tokenizer_path
from holdfast.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    prose,
    measure_peak_memory,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\t.,!'<|aZs7é\u0301\u0338İ\u00a0\u2003漢😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


@pytest.fixture(
    scope="module",
    params=[
        (FileTokenizer, BYTE_TOKENIZER),
        (FileTokenizer, WORD_TOKENIZER),
        (BytePairCodec, BYTE_TOKENIZER),
    ],
)
def ours_and_library(spark, request):
    tokenizer_cls, name = request.param
    return tokenizer_cls(spark, tokenizer_path(name)), library_tokenizer(name)


def encode(tokenizer: FileTokenizer, texts: list[str]) -> list[list[int]]:
    ids, bounds = tokenizer.encode_array(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(ours_and_library, texts):
    tokenizer, reference = ours_and_library
    assert encode(tokenizer, texts) == [
        reference_token_ids(reference, text) for text in texts
    ]


def test_unicode_character_encoding_matches_reference(ours_and_library):
    tokenizer, reference = ours_and_library
    chars = map(chr, [*range(0x600), *range(0x4DF0, 0xA010)])
    texts = [f"{char} {char}s A{char}" for char in chars]
    assert encode(tokenizer, texts) == [
        reference_token_ids(reference, text) for text in texts
    ]


@pytest.mark.parametrize("stand_in", [None, "!"])
def test_out_of_vocabulary_bytes_do_not_misalign_token_ids(spark, tmp_path, stand_in):
    reference = library_tokenizer(BYTE_TOKENIZER)
    reference.model = BPE(
        {"!": 0, "a": 1, "b": 2, "ab": 3},
        [("a", "b")],
        unk_token=stand_in,
        fuse_unk=True,
    )
    reference.save(str(tmp_path / "tokenizer.json"))
    texts = ["abxyz", "ba", "xyz", "aab b"]
    actual = encode(FileTokenizer(spark, str(tmp_path / "tokenizer.json")), texts)
    assert actual == [reference_token_ids(reference, text) for text in texts]


def test_encodes_edge_case_long_and_duplicate_rows_on_executors(
    spark, ours_and_library
):
    tokenizer, reference = ours_and_library
    input_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(3, 30_000), prose(4, 9000).replace(" ", "")]
        ),
        (3, "a"),
        (None, "b"),
    ]
    actual = rows(
        documents(spark, input_rows).select(
            "doc_id", unpack_ids(tokenizer.encode("text"))
        )
    )
    assert sorted(actual, key=str) == sorted(
        [(doc_id, reference_token_ids(reference, text)) for doc_id, text in input_rows],
        key=str,
    )


@pytest.mark.parametrize("chunks_per_step", [7, 1000])
def test_chunk_cache_eviction_does_not_change_token_ids(
    spark, monkeypatch, chunks_per_step
):
    monkeypatch.setattr("holdfast.llm.chunk_memory._CHUNKS_PER_STEP", chunks_per_step)
    monkeypatch.setattr("holdfast.llm.tokenizing._MAX_REMEMBERED_CHUNKS", 20)
    tokenizer = FileTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
    reference = library_tokenizer(BYTE_TOKENIZER)
    assert all(
        encode(tokenizer, [text]) == [reference_token_ids(reference, text)]
        for text in map(prose, range(5), [60] * 5)
    )


@pytest.mark.parametrize("kind", [FileTokenizer, BytePairCodec])
def test_falls_back_to_full_text_when_chunking_is_unsupported(spark, tmp_path, kind):
    reference = library_tokenizer(BYTE_TOKENIZER)
    reference.pre_tokenizer.add_prefix_space = True
    reference.enable_truncation(2)
    reference.save(str(tmp_path / "tokenizer.json"))
    reference.no_truncation()
    actual = encode(kind(spark, str(tmp_path / "tokenizer.json")), EDGE_CASE_TEXTS)
    assert actual == [reference_token_ids(reference, text) for text in EDGE_CASE_TEXTS]


def test_decoding_matches_reference_including_invalid_utf8(spark):
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    reference = library_tokenizer(BYTE_TOKENIZER)
    rng = random.Random(5)
    id_lists = [
        [],
        [50256, 99_999, 0],
        *[rng.choices(range(400), k=8) for _ in range(300)],
    ]
    ids_df = create_local_df(
        spark,
        [*[(np.array(ids, ID).tobytes(),) for ids in id_lists], (None,)],
        "ids binary",
    )
    actual = [row[0] for row in ids_df.select(codec.decode("ids")).collect()]
    assert actual == [
        *[reference.decode(ids, skip_special_tokens=False) for ids in id_lists],
        "",
    ]
    round_trip_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", codec.decode(codec.encode("text"))
    )
    assert rows(round_trip_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_codec_rejects_non_byte_level_tokenizer(spark):
    assert json.loads(library_tokenizer(WORD_TOKENIZER).to_str())["normalizer"]
    with pytest.raises(InputError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("seed", range(5))
def test_merge_table_merges_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    pairs = list(
        dict.fromkeys(
            (rng.randrange(3 + n // 3), rng.randrange(3 + n // 3)) for n in range(40)
        )
    )
    merges = [(*pair, 3 + index) for index, pair in enumerate(pairs)]
    rng.shuffle(merges)
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def merge_by_brute_force(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merges[rank][2], *word[pos + 2 :]]
        return word

    words = [
        rng.choices(range(3), k=length)
        for length in [*range(1, 40), 253, 254, 255, 510, 511]
    ]
    symbols = np.concatenate(words)
    bounds = np.cumsum([0, *map(len, words)])
    MergeTable(merges).apply(symbols, bounds)
    assert [
        word[word != GAP].tolist() for word in np.split(symbols, bounds[1:-1])
    ] == list(map(merge_by_brute_force, words))


def test_long_word_is_merged_in_bounded_memory(spark):
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    word = prose(1, 16_000).replace(" ", "")
    codec.encode_array(pa.array(["loads the vocabulary"]))
    (ids, _), peak_bytes = measure_peak_memory(
        lambda: codec.encode_array(pa.array([word]))
    )
    assert ids.tolist() == reference_token_ids(
        library_tokenizer(BYTE_TOKENIZER), word
    ) and peak_bytes < 100 * len(word.encode())
