from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.grammar import MIN_PAIR_COUNT, compress
from holdfast.llm.queries import WORD_TOKENIZER
from holdfast.llm.token_files import TokenFiles
from holdfast.llm.tokenizing import ID, FileTokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    prose,
)
from tests.support import rows

REPEATED_TOKEN_SEQUENCES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1), st.integers(1, 12)
    )
)


@settings(max_examples=200, deadline=None)
@given(REPEATED_TOKEN_SEQUENCES, st.data())
def test_compression_round_trips_any_token_range(sequences, data):
    ids = [token for sequence, repeats in sequences for token in sequence * repeats]
    grammar = compress(np.array(ids, ID))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        grammar.expand(0, len(ids)).tolist() == ids
        and grammar.expand(start, stop).tolist() == ids[start:stop]
    )
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)
        < MIN_PAIR_COUNT
    )
    assert len(set(map(tuple, grammar.rules))) == len(grammar.rules)


def test_compresses_repeated_passages_and_long_runs():
    passage = np.random.default_rng(1).integers(0, 5000, 1000)
    for ids, size_limit in [(np.tile(passage, 200), 2100), (np.full(1_000_000, 7), 60)]:
        grammar = compress(ids)
        assert len(grammar.sequence) + grammar.rules.size < size_limit


def test_token_files_round_trip_and_support_range_reads(spark, as_on_a_cluster, output):
    reference = library_tokenizer(WORD_TOKENIZER)
    token_files = TokenFiles(spark, output)
    texts = {
        (-3) ** n: text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *map(prose, range(20), range(0, 2000, 100))]
        )
    }
    docs_df = documents(spark, [*texts.items(), (1, None), (None, "left out")])
    token_files.write(
        docs_df,
        FileTokenizer(spark, tokenizer_path(WORD_TOKENIZER)),
        end_id=1,
        shard_tokens=500,
    )

    doc_ids = sorted(texts)
    token_arrays = [
        np.array([*reference_token_ids(reference, texts[doc_id]), 1], ID)
        for doc_id in doc_ids
    ]
    expected = [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(
            doc_ids, accumulate([0, *map(len, token_arrays)]), token_arrays
        )
    ]
    assert rows(token_files.documents()) == expected
    assert rows(token_files.documents(-30, 700)) == [
        row for row in expected if -30 <= row[0] <= 700
    ]
    assert (
        b"".join(chunk for _, chunk in rows(token_files.stretch(1234, 9876)))
        == np.concatenate(token_arrays)[1234:9876].tobytes()
    )
    assert rows(token_files.stretch(10**9, 10**10)) == []
