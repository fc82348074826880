import random
import tracemalloc
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql.functions import concat

from holdfast.llm import fingerprints
from holdfast.llm.fingerprints import BASES, PRIME
from holdfast.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows


def polynomial_hash(text: str) -> str:
    hashes = [0] * len(BASES)
    for char in reversed(text):
        hashes = [
            (value * base + ord(char) + 1) % PRIME for value, base in zip(hashes, BASES)
        ]
    return "".join(f"{value:08x}" for value in hashes)


def prefix_suffix_similarity(left: str, right: str) -> float:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1.0
    )


def test_compares_each_document_with_next_document_and_variant(spark):
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "same", "same", "sane"]]
    doc_ids = [-(2**63), *range(-90, 200, 27), 2**63 - 1]
    docs = documents(
        spark,
        [
            *zip(doc_ids, [None, *texts[1:]], strict=True),
            (doc_ids[-1], "lesser"),
            (None, "no id"),
        ],
    )
    result = fingerprints.compare_documents(docs, joined=concat("text", "next"))
    actual = rows(
        result,
        "doc_id",
        "n_chars",
        "fingerprint",
        "next.likeness",
        "joined.fingerprint",
        "joined_text",
    )
    pairs = zip(doc_ids, texts, texts[1:] + texts[:1])
    assert actual == [
        (
            doc_id,
            len(a),
            polynomial_hash(a),
            prefix_suffix_similarity(a, b),
            polynomial_hash(a + b),
            a + b,
        )
        for doc_id, a, b in pairs
    ]
    assert fingerprints.compare_documents(docs.limit(0)).collect() == []


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "\x00",
        "\x00\x00",
        "\U0010ffff" * 5000,
        prose(1, 220_000),
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    actual = [row[0] for row in df.select(fingerprints.fingerprint("text")).collect()]
    assert actual == [polynomial_hash(text or "") for text in texts]
    assert len(set(actual)) == len({text or "" for text in texts})
    assert df.limit(0).select(fingerprints.fingerprint("text")).collect() == []


def test_span_fingerprint_and_longest_common_extension_match_slicing(spark):
    rng = random.Random(2)

    def generate_text() -> str:
        return "".join(rng.choices("aé😀", [12, 1, 1], k=rng.randint(0, 30)))

    cases = [
        (generate_text(), rng.randint(-1, 20), generate_text(), rng.randint(-1, 20))
        for _ in range(400)
    ]
    df = create_local_df(
        spark,
        [*cases, (None, 0, None, 0), ("a", None, "a", 0)],
        "a string, i int, b string, j int",
    )
    span = fingerprints.span_fingerprint("a", "i", "j")
    extension = fingerprints.longest_common_extension("a", "i", "b", "j")
    *actual, null_text_row, null_offset_row = df.select(span, extension).collect()
    for (a, i, b, j), (span_hash, length) in zip(cases, actual):
        assert span_hash == (
            polynomial_hash(a[i : i + j])
            if min(i, j) >= 0 and i + j <= len(a)
            else None
        )
        assert length == (
            len(commonprefix([a[i:], b[j:]]))
            if 0 <= i <= len(a) and 0 <= j <= len(b)
            else None
        )
    assert null_text_row == (polynomial_hash(""), 0) and null_offset_row == (None, None)


def test_locates_mismatch_in_very_long_text_with_bounded_memory():
    text = "\U0010ffff" * 3_000_000
    texts = [pa.array([text]), pa.array([f"{text[:2_000_003]}x{text[2_000_004:]}"])]
    tracemalloc.start()
    try:
        original, modified = (
            fingerprints.PrefixHashes(array, fingerprints.PowerTable())
            for array in texts
        )
        actual = (
            original.extension(0, modified, 0).item(),
            original.common_suffix(modified, original.lengths).item(),
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == (2_000_003, 999_996) and peak_bytes < 12 * len(texts) * len(text)


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    pairs = [
        ("abcdefgh", "abcXXfgh"),
        ("abcd", "abcd"),
        ("aaaa", "aa"),
        ("ab", "cd"),
        (None, ""),
        ("a", None),
    ]
    result = create_local_df(spark, pairs, "a string, b string").select(
        fingerprints.compare("a", other="b").alias("c")
    )
    actual = result.selectExpr(
        "c.other.prefix", "c.other.suffix", "c.other.likeness"
    ).collect()
    assert actual == [
        (3, 3, 0.75),
        (4, 0, 1.0),
        (2, 0, 0.5),
        (0, 0, 0.0),
        (0, 0, 1.0),
        (0, 0, 0.0),
    ]
