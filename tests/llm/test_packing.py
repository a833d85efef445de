import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docvec.llm import bm25, recipe, tokens
from docvec.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

EDGE_CASE_TEXTS = [
    "It's  A\u0301 \u0301ΟΔΟΣ J\u030c 1234 don't!'s <|endoftext|>x",
    "no\u00a0break\u2003em\x1cunit\x85line \0 nul\0\0 😀 汉字",
    "aaaaaaaa aaaaaaaaa aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa",
]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(seed, 3 * seed) for seed in range(80))]
    ),
    *build_edge_case_rows()[:5],
]


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [[*encoding.ids, vocabulary.end_id] for encoding in encoded]


def concat_token_ids(pieces, key_col, offset_col):
    """Concatenate token IDs per document or sequence, asserting that its pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == len(ids_by_key[piece[key_col]])
        assert 0 < piece["length"] == len(piece["ids"]) // 4
        ids_by_key[piece[key_col]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return ids_by_key


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_reassemble_into_documents_and_full_sequences(spark, file):
    vocabulary = tokens.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=2
    )
    docs = with_conflicting_columns(documents(spark, ROWS))
    packed = pack_documents(docs, vocabulary, 300, shard_tokens=20_000)
    pieces, (ids, texts) = collect_rows(packed), zip(*ROWS, strict=True)
    expected = dict(zip(ids, encode_texts(vocabulary, texts), strict=True))
    assert concat_token_ids(pieces, "doc_id", "start") == expected
    assert all(
        piece["doc_tokens"] == len(expected[piece["doc_id"]]) for piece in pieces
    )

    sequences = concat_token_ids(pieces, "sequence_id", "offset")
    partial_per_shard = Counter(
        sequence_id >> 32 for sequence_id, ids in sequences.items() if len(ids) != 300
    )
    assert len(partial_per_shard) > 1 and set(partial_per_shard.values()) == {1}
    for row in collect_rows(assemble_sequences(packed, 300)):
        ids = sequences.pop(row["sequence_id"])
        assert row["input_ids"] == ids + [0] * (
            0 if len(ids).bit_count() == 1 else 300 - len(ids)
        )
        assert (row["offsets"][0], row["offsets"][-1]) == (0, len(ids))
    assert not sequences


def test_packs_documents_by_topic_regardless_of_partitioning(spark):
    topics = ["cat dog horse cow", "red green blue pink", "rain snow wind sun"]
    rows = [(doc_id, f"the {topics[doc_id % 3]} and more") for doc_id in range(24)]
    packed = [
        collect_rows(
            pack_documents(
                documents(spark, rows, num_partitions), recipe.load_vocabulary(), 32
            )
        )
        for num_partitions in (1, 5)
    ]
    assert_rows_equal(*packed)
    assert (
        len({(piece["sequence_id"], piece["doc_id"] % 3) for piece in packed[0]}) == 6
    )


def test_balances_duplicates_across_shards_and_packs_edge_case_rows(spark):
    rows = [
        *((doc_id, "the same words again") for doc_id in range(2000)),
        *build_edge_case_rows()[5:],
    ]
    vocabulary = recipe.load_vocabulary()
    pieces = collect_rows(
        pack_documents(documents(spark, rows), vocabulary, 64, shard_tokens=1000)
    )
    packed_doc_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    )
    assert packed_doc_counts == Counter(doc_id for doc_id, _ in rows)
    tokens_per_shard = Counter()
    for piece in pieces:
        tokens_per_shard[piece["sequence_id"] >> 32] += piece["length"]
    assert tokens_per_shard.total() == sum(
        map(len, encode_texts(vocabulary, [text for _, text in rows]))
    )
    assert max(tokens_per_shard.values()) < 1500


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), recipe.load_vocabulary()).count() == 0


def test_cached_word_encoder_matches_text_encoder_across_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 300)
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    word_encoder = tokens.CachedWordEncoder(tokenizer, "<u2")
    text_encoder = tokens.TextEncoder(tokenizer, "<u2")
    for texts in [
        [""],
        *([generate_text(seed, 150), "", *EDGE_CASE_TEXTS] for seed in range(8)),
    ]:
        actual, expected = word_encoder.encode(pa.array(texts)), text_encoder.encode(
            pa.array(texts)
        )
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]


@pytest.mark.parametrize("added", [[], ["split</w>"], ["split"]])
def test_line_encoder_matches_per_word_encoding(added):
    tokenizer = Tokenizer.from_file(recipe.load_vocabulary().path)
    tokenizer.add_tokens(added)
    line_encoder = tokens.LineEncoder(tokenizer, "<u2")
    text_encoder = tokens.TextEncoder(tokenizer, "<u2")
    mixed_text = f"Größe, naïve. a., . café İa 汉a unsplittable {' '.join(EDGE_CASE_TEXTS)} {generate_text(1, 99)}"
    for words in ([], ["plain"], ["42"], mixed_text.split()):
        words = pa.array(words, pa.string())
        actual, expected = line_encoder.encode(words), text_encoder.encode(words)
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]


def test_inverted_index_scores_match_bm25_formula():
    docs = [[1, 2, 2, 3], [2, 4], [4, 4, 4, 1, 0], [3]]
    statistics = bm25.CorpusStatistics(
        np.array([0.1, 0.7, 0.9, 1.3, 0.4]), mean_length=3.5
    )
    index = bm25.InvertedIndex(
        np.concatenate(docs), np.array([*map(len, docs)]), statistics
    )
    for doc, score in zip(docs, index.scores(np.array([2, 4])), strict=True):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 3.5)
        terms = [(statistics.idf[term], doc.count(term)) for term in (2, 4)]
        assert math.isclose(
            score, sum(idf * tf * 2.2 / (tf + length_norm) for idf, tf in terms)
        )


def test_many_empty_texts_fill_sequences_in_doc_id_order(spark):
    docs = spark.range(100 * 4096).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, '', NULL) AS text"
    )
    pieces = pack_documents(docs, recipe.load_vocabulary()).toArrow().sort_by("doc_id")
    global_offsets = (
        pieces["sequence_id"].to_numpy() * 4096 + pieces["offset"].to_numpy()
    )
    assert np.array_equal(global_offsets, np.arange(100 * 4096))
