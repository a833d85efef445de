"""Test queries on the sample tables against equivalent SQL or directly computed results."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from docvec.llm import queries, queries_sql, recipe
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import encode_texts
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.support import assert_rows_equal, index_by, collect_rows

SQL_EQUIVALENTS = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] for row in sample.rows("documents")}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, sample, query):
    assert_rows_equal(query(spark, sample.path), sample.sql(SQL_EQUIVALENTS[query]))


def test_repeated_passages_match_brute_force(spark, sample, texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(kept_bytes),
            "n_spans": len(spans),
            "kept_sha256": sha256(kept_bytes).hexdigest(),
        }
        for (doc_id, text), (spans, kept_bytes) in brute_force_substring_dedup(
            texts.items(), 100
        ).items()
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample.path), expected)


def test_packed_pieces_have_correct_checksums_and_minimal_sequence_count(
    spark, sample, texts
):
    tokens_by_doc = dict(
        zip(texts, encode_texts(recipe.load_vocabulary(), texts.values()), strict=True)
    )
    pieces = collect_rows(queries.packed_pieces(spark, sample.path))
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_tokens, "<u4"))
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len({piece["sequence_id"] for piece in pieces}) == -(
        -total_tokens // recipe.CONTEXT_LENGTH
    )


def test_documents_get_unique_slots_in_equal_sized_shards(spark, sample, texts):
    assignments = index_by(
        "doc_id", collect_rows(queries.shard_placement(spark, sample.path))
    )
    for doc_id, text in texts.items():
        size_and_checksum = (
            assignments[doc_id]["size"],
            assignments[doc_id]["text_crc32"],
        )
        assert size_and_checksum == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    shard_slots = sorted((row["shard"], row["slot"]) for row in assignments.values())
    assert shard_slots == [divmod(i, len(texts) // 8) for i in range(len(texts))]


def test_source_mixture_approximates_domain_weights(spark, sample):
    mixed_rows = collect_rows(queries.source_mixture(spark, sample.path))
    tokens_per_domain = Counter()
    for row in mixed_rows:
        tokens_per_domain[row["domain"]] += row["n_tokens"]
    shares = {
        domain: count / tokens_per_domain.total()
        for domain, count in tokens_per_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.02)
    assert max(Counter(row["doc_id"] for row in mixed_rows).values()) == 2


def test_neighbours_meet_recall_target(spark, sample):
    embeddings = sorted(sample.rows("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in embeddings])
    results = collect_rows(queries.inner_product_neighbours(spark, sample.path))
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_chat_digests_cover_every_turn(spark, sample):
    transcripts = defaultdict(str)
    for turn in sorted(sample.rows("conversations"), key=lambda turn: turn["turn"]):
        transcripts[turn["conv_id"]] += f"{turn['role']}\n{turn['text']}\n"
    digests = queries.chat_digests(
        queries.read_table(spark, sample.path, "conversations")
    )
    actual = {row["conv_id"]: row["turns_sha256"] for row in collect_rows(digests)}
    assert actual == {
        conv_id: sha256(text.encode()).hexdigest()
        for conv_id, text in transcripts.items()
    }
