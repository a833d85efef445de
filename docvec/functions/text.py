"""Text normalization and content hashing. Texts with the same normalized form share an id.

Spark has no built-in NFC, case folding or BLAKE2b, so these run as Arrow UDFs.
"""

import unicodedata
from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

ID_BYTES = 16


def folded(text: str) -> str:
    """Apply Unicode NFC normalization and full case folding."""
    return unicodedata.normalize("NFC", text).casefold()


def flat(text: str) -> str:
    """Apply NFC and case folding, then trim and collapse whitespace to single spaces.

    Whitespace includes the Unicode whitespace characters plus U+001C to U+001F.
    """
    return " ".join(folded(text).split())


def _map_distinct(
    texts: pa.Array, func: Callable, return_type: pa.DataType
) -> pa.Array:
    """Apply a function once per distinct text in a batch, preserving nulls."""
    encoded = texts.dictionary_encode()
    return pa.array(map(func, encoded.dictionary.to_pylist()), return_type).take(
        encoded.indices
    )


def normalized(text: Column | str) -> Column:
    """Normalize a text column with NFC, case folding and whitespace collapsing (see `flat`)."""

    @F.arrow_udf(StringType())
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return _map_distinct(texts, flat, pa.string())

    return normalize_batch(text)


def content_id(text: Column | str, key: bytes, digest_size: int = ID_BYTES) -> Column:
    """Return the keyed BLAKE2b digest of the normalized text, as bytes."""

    def hash_text(value: str) -> bytes:
        return blake2b(flat(value).encode(), key=key, digest_size=digest_size).digest()

    @F.arrow_udf(BinaryType())
    def hash_batch(texts: pa.Array) -> pa.Array:
        return _map_distinct(texts, hash_text, pa.binary())

    return hash_batch(text)


def exact_text_hash(text: Column | str) -> Column:
    """Hash the raw text with SHA-256 so joins and aggregations shuffle a 32-byte key instead."""
    return F.unhex(F.sha2(text, 256))


def token_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null.

    Normalization is skipped because it never changes token boundaries.
    """

    @F.arrow_udf(LongType())
    def count_tokens(texts: pa.Array) -> pa.Array:
        return _map_distinct(
            texts, lambda value: len(value.split()), pa.int64()
        ).fill_null(0)

    return count_tokens(text)
