"""Tests for the standard corpus queries and the pipeline on sample and empty tables."""

from collections import Counter
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm import packing, queries, queries_sql
from holdfast.llm.tokenizing import ID
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table, table_path
from tests.llm.corpora import (
    reference_token_ids,
    library_tokenizer,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_valid_sequences
from tests.llm.test_repeats import removed_by_brute_force
from tests.llm.test_simhash import components_by_brute_force, reference_simhash
from tests.support import assert_same_rows, data_dir, rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(rows(read_table(spark, folder, "documents"), "doc_id", "text"))


@pytest.fixture(scope="module")
def without_rows(folder, tmp_path_factory):
    empty_corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(table_path(folder, name)).slice(0, 0),
            table_path(empty_corpus_dir, name),
        )
    return str(empty_corpus_dir)


def reference_deduplicated_bytes(texts: dict[int, str]) -> dict[int, bytes]:
    removal_masks = removed_by_brute_force(texts, 100)
    return {
        doc_id: np.frombuffer((text or "").encode(), np.uint8)[
            ~removal_masks[doc_id]
        ].tobytes()
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.top_collocations, queries.line_rule_verdicts],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("pages", "documents"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    expected = connection.execute(
        getattr(queries_sql, query.__name__.upper())
    ).fetchall()
    assert expected
    assert_same_rows(query(spark, sample_dir).collect(), expected)


def test_every_token_is_packed_once(spark, folder, texts):
    pieces_df, reference, expected = (
        queries.packed_sequences(spark, folder),
        library_tokenizer(queries.BYTE_TOKENIZER),
        [],
    )
    for doc_id, text in texts.items():
        ids = np.array([*reference_token_ids(reference, text), 0], ID)
        piece_bounds = enumerate(pairwise(sorted({0, *range(len(ids), 0, -2048)})))
        expected += [
            (doc_id, piece, start, end - start, crc32(ids[start:end]))
            for piece, (start, end) in piece_bounds
        ]
    assert rows(pieces_df.drop("sequence_id", "offset")) == expected
    assert (
        count_valid_sequences(pieces_df.collect(), 2048)
        <= sum(piece[3] for piece in expected) // 2048 + 2
    )


def test_token_and_deduplicated_text_checksums_match_reference(spark, folder, texts):
    byte_tokenizer, word_tokenizer = map(
        library_tokenizer, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
    )
    deduped_bytes = reference_deduplicated_bytes(texts)
    start = 0
    checksum_queries = (
        queries.byte_pair_round_trip,
        queries.token_file_round_trip,
        queries.repeats_removed,
    )
    results = [rows(query(spark, folder)) for query in checksum_queries]
    for (doc_id, text), encoded_row, stored_row, deduped_row in zip(
        texts.items(), *results, strict=True
    ):
        ids = np.array(reference_token_ids(byte_tokenizer, text), ID)
        data = text.encode()
        assert encoded_row == (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(data).hexdigest(),
        )
        ids = np.array([*reference_token_ids(word_tokenizer, text), 1], ID)
        assert stored_row == (doc_id, start, len(ids), crc32(ids))
        assert deduped_row[:3] + deduped_row[4:] == (
            doc_id,
            len(data),
            len(data) - len(deduped_bytes[doc_id]),
            sha256(deduped_bytes[doc_id]).hexdigest(),
        )
        start += len(ids)


def test_fingerprints_are_reported_in_hex(spark, folder, texts):
    actual = rows(queries.simhash_components(spark, folder), "doc_id", "fingerprint")
    assert actual == [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    ]


def test_each_pipeline_stage_processes_previous_stage_output(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    edge_cases_df = docs_df.where("doc_id < 9").selectExpr(
        "nullif(doc_id, 3) AS doc_id",
        "if(doc_id = 4, NULL, text) AS text",
        "NULL AS lang",
        "source",
        "n_chars",
    )
    stage_dfs = [with_conflicting_columns(docs_df.unionByName(edge_cases_df))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    filtered, deduped, cleaned = (
        dict(rows(df.where("doc_id IS NOT NULL"), "doc_id", "text"))
        for df in stage_dfs[1:-1]
    )

    labels = rows(read_table(spark, folder, "labels").where("doc_id != 4"))
    assert all(
        (doc_id in filtered) == (quality and not toxic)
        for doc_id, quality, toxic in labels
    )
    components = components_by_brute_force(
        {doc_id: reference_simhash(text) for doc_id, text in filtered.items()}
    )
    assert (
        deduped
        == {doc_id: filtered[doc_id] for doc_id in components.values()}
        != filtered
    )
    assert (
        cleaned
        == {
            doc_id: data.decode(errors="ignore")
            for doc_id, data in reference_deduplicated_bytes(deduped).items()
        }
        != deduped
    )
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()

    pieces = stage_dfs[4].collect()
    reference = library_tokenizer(queries.BYTE_TOKENIZER)
    lengths = Counter()
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(reference, text), 0], ID)
        for doc_id, text in cleaned.items()
    }
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID)
        for row in packing.assemble_sequences(stage_dfs[4]).collect()
    }
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == crc32(expected_ids)
        assert np.array_equal(
            sequences[piece.sequence_id][piece.offset :][: piece.length], expected_ids
        )
        lengths[piece.doc_id] += piece.length
    assert lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert count_valid_sequences(pieces, 2048) <= lengths.total() // 2048 + 3


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.repeats_removed,
        queries.byte_pair_round_trip,
        queries.url_verdicts,
        queries.quality_grades,
        queries.simhash_components,
        queries.token_file_round_trip,
        queries.embedding_components,
        queries.top_collocations,
        queries.line_rule_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, without_rows, query):
    assert query(spark, without_rows).collect() == []
