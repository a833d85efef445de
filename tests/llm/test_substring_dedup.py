import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docvec.llm import repeat_routing, substring_dedup
from docvec.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from docvec.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    documents,
    replace_random_words,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

REPETITIVE_BYTES = st.lists(
    st.tuples(
        st.binary(max_size=6) | st.sampled_from([b"\0", b"ab", b"\xff"]),
        st.integers(1, 90),
    ),
    max_size=12,
).map(lambda parts: b"".join(pattern * repeats for pattern, repeats in parts))


def assert_suffix_array_matches_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES)
def test_induced_sort_handles_repetitive_bytes(text):
    assert_suffix_array_matches_naive_sort(text)


def test_induced_sort_handles_text_long_enough_for_vectorized_path():
    text = generate_text(1, 700)
    assert_suffix_array_matches_naive_sort(
        f"{text} {replace_random_words(text, 1, 30)} {generate_text(2, 700)}".encode()
    )


def build_corpus():
    passage = generate_text("passage", 60)
    line = generate_text("line", 11)
    base = generate_text("base", 400)
    digits = "".join(random.Random(3).choices("0123456789", k=100))
    texts = [
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 20)} {line}"
            for seed in range(1, 40)
        ),
        *(replace_random_words(base, seed, seed) for seed in range(12)),
        *(
            base,
            base,
            base[:150],
            f"<{digits}>",
            f"({digits})",
            f"[{digits[:99]}]",
            digits,
        ),
        *(
            digits[:50],
            digits[50:],
            "word " * 90,
            "ü" * 300,
            f"é{passage}é",
            f"è{passage}è",
        ),
    ]
    random.Random(4).shuffle(texts)
    return [*enumerate(texts), *build_edge_case_rows(), (None, base)]


def brute_force_substring_dedup(rows, length):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results[row] = spans, bytes(
            b
            for b, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
    return results


def assert_dedup_matches_brute_force(spark, rows, length):
    actual = collect_rows(
        remove_repeats(with_conflicting_columns(documents(spark, rows)), length)
    )
    expected = brute_force_substring_dedup(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")
        assert row["data"] == "mine"


def test_substring_dedup_matches_brute_force(spark):
    assert_dedup_matches_brute_force(spark, build_corpus(), 100)


@pytest.mark.parametrize("length", [100, 13, 1])
def test_dedup_is_exact_with_small_pieces_many_shards_and_hot_anchors(
    spark, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "PIECE_WINDOWS", 300)
    monkeypatch.setattr(substring_dedup, "MOST_COPIES", 5)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeat_routing, "BLOCK_BYTES", 20_000)
    assert_dedup_matches_brute_force(
        spark, [row for row in build_corpus() if (row[0] or 9007) < 9007], length
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "short")], [(1, generate_text(1, 200)), (2, generate_text(2, 200))]],
)
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert_dedup_matches_brute_force(spark, rows, 100)


def test_deduplicates_large_document_with_thousands_of_repeats(spark):
    repeated_passage = generate_text("refrain", 30)
    text = "".join(
        f"{repeated_passage} {generate_text(seed, 30)}\n" for seed in range(5000)
    )
    assert_dedup_matches_brute_force(spark, [(1, text)], 100)
