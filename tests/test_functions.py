import json
import sys
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docvec import Settings
from docvec.functions.deep_json import read_json
from docvec.functions.ids import from_hex
from docvec.functions.payloads import with_payload_fields
from docvec.functions.text import content_id, normalized, token_count
from docvec.functions.times import format_iso, parse_iso, parse_iso_datetime
from docvec.operators.embedders import TokenHashEmbedder
from docvec.sources.literals import create_local_dataframe
from docvec.sources.tables import STRING, columns
from tests import sequential
from tests.awkward import EDGE_CASE_PAYLOADS, TIMESTAMP_STRINGS
from tests.support import collect_rows


def create_text_df(spark, texts):
    return create_local_dataframe(
        spark, [(text,) for text in texts], columns(text=STRING)
    )


def evaluate(spark, column_fn, texts):
    return (
        create_text_df(spark, texts)
        .select(column_fn(F.col("text")))
        .toArrow()[0]
        .to_pylist()
    )


def test_content_id_depends_on_normalized_text_and_key(spark):
    variants = ["Straße\r\n \u00c9", "STRASSE\u00a0e\u0301", "\x1cstrasse\u3000\u00e9 "]
    texts = [*variants, "strasse\u200b \u00e9", None]
    first, second, third, zero_width_id, null_id = evaluate(
        spark, lambda t: content_id(t, b"k"), texts
    )
    assert first == second == third == sequential.content_id("strasse é", b"k")
    assert zero_width_id != first
    assert null_id is None
    assert evaluate(spark, lambda text: content_id(text, b"other"), texts[:1]) != [
        first
    ]


def test_normalization_and_tokenization_match_reference_for_all_code_points(spark):
    characters = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    text = "x".join(characters)
    normalized_text = sequential.flat(text)
    counts = sequential.count_tokens(text)
    assert evaluate(spark, normalized, [text]) == [normalized_text]
    assert evaluate(spark, token_count, [text]) == [sum(counts)]
    assert TokenHashEmbedder(unit_length=False).encode([text])[0].tolist() == counts


def test_from_hex_accepts_only_complete_hex_pairs(spark):
    texts = ["0aFf", "", "a", "0xab", "ab\n", " ab", "١٢", None]
    assert evaluate(spark, from_hex, texts) == [b"\x0a\xff"] + [None] * 7


def test_iso_timestamps_parse_consistently_in_columns_and_filters(spark):
    texts = [
        *TIMESTAMP_STRINGS,
        "0000-01-01",
        "0001-01-01",
        "2024-02-29 23:59:60",
        "2025-03-09T02:30:00+24:00",
    ]
    expected = list(map(sequential.iso_time, texts))
    assert evaluate(spark, parse_iso, texts) == expected
    for text, timestamp in zip(texts, expected, strict=True):
        if timestamp:
            assert parse_iso_datetime(text) == timestamp
        else:
            with pytest.raises(ValueError, match="ISO|day"):
                parse_iso_datetime(text)


def test_format_iso_emits_six_fractional_digits_or_none(spark):
    texts = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00.100000",
        "0999-01-01T00:00:00.000001",
    ]
    assert evaluate(spark, lambda text: format_iso(parse_iso(text)), texts) == texts


def parsed_in_python(text):
    try:
        value = json.loads(text or "", parse_constant=int)
        shape = "object" if isinstance(value, dict) else "not_object"
    except ValueError:
        value, shape = None, "malformed" if text else "empty"

    def get_field(parent, name, expected_type=str):
        field_value = parent.get(name) if isinstance(parent, dict) else None
        return field_value if isinstance(field_value, expected_type) else None

    return {
        "text": text,
        "shape": shape,
        "repository": get_field(value, "repository"),
        "ref_id": get_field(value, "id"),
        "track_id": get_field(get_field(value, "meta", dict), "track_id"),
    }


def test_valid_and_corrupted_payloads_parse_as_strict_json(spark):
    # These payloads and their corrupted variants are synthetic test data.
    payload = '{"id": "a", "meta": {"track_id": "b"}, "repository": "track_id"}'
    texts = [
        *EDGE_CASE_PAYLOADS,
        *[
            payload,
            payload + "\n",
            payload + payload,
            payload.replace('"track_id": "b"', ""),
        ],
        *[
            payload.replace("a", fragment, 1)
            for fragment in ('\\"', "\t", "\\n", "é😀", "\\")
        ],
        *['{"id": "first", "id": "last"}', '{"id": NaN}', "1,2", "1 2", '{"id": true}'],
        *[payload[:i] + payload[i + 1 :] for i in range(len(payload))],
    ]
    parsed = collect_rows(
        with_payload_fields(create_text_df(spark, texts), F.col("text"))
    )
    assert parsed == list(map(parsed_in_python, texts))


@pytest.mark.parametrize(
    "key", ["00ff", " 00FF ", b"\x00\xff", bytearray([0, 255]), [0, 255]]
)
def test_id_key_accepts_hex_bytes_or_byte_values(key):
    assert Settings(id_key=key).id_key == b"\x00\xff"


@pytest.mark.parametrize(
    "key", ["key", "abc", [256], [1.0], [True], 7, None, bytes(65)]
)
def test_invalid_id_keys_are_rejected(key):
    with pytest.raises((TypeError, ValueError)):
        Settings(id_key=key)


@pytest.mark.parametrize("size", [0, -1, True, "64", 1.5])
def test_embedding_size_must_be_positive_integer(size):
    with pytest.raises(ValueError, match="embedding_size"):
        Settings(embedding_size=size)


def test_clock_returns_current_or_fixed_time_in_utc():
    assert abs(Settings().clock().replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=1
    )
    fixed_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert Settings(now=fixed_time).clock() == datetime(2025, 1, 1)


def test_embedding_size_is_inferred_from_and_validated_against_embedder():
    assert Settings(embedder=TokenHashEmbedder(8)).embedding_size == 8
    with pytest.raises(ValueError, match="embedder makes 8"):
        Settings(embedder=TokenHashEmbedder(8), embedding_size=64)


JSON_FRAGMENTS = [
    *'[[]]{},,:"\\ 01-',
    '"a"',
    '"[\\""',
    '"a":',
    "null",
    "[]",
    "{}",
    "[1,[2]]",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_read_json_matches_stdlib_on_valid_and_invalid_input(fragment):
    def try_parse(parse, text):
        try:
            return parse(text)
        except ValueError:
            return ValueError

    for text in (fragment, f"[{fragment}]", f'{{"k":{fragment}}}'):
        assert try_parse(read_json, text) == try_parse(json.loads, text)
