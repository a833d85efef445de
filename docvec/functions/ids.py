"""Document id helpers. Ids are stored as binary and exposed to callers as lowercase hex."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hex(id_bytes: Column | str) -> Column:
    """Encode a binary id as lowercase hex."""
    return F.lower(F.hex(id_bytes))


def from_hex(text: Column) -> Column:
    """Decode case-insensitive hex to bytes. Empty, odd-length or non-hex input gives null."""
    return F.when(
        text.rlike(r"\A[0-9a-fA-F]+\z") & (F.length(text) % 2 == 0), F.unhex(text)
    )


def deterministic_uuid(*parts: Column) -> Column:
    """Hash strings into a UUID-formatted id that, unlike a random one, is stable on task retry."""
    digest = F.md5(F.concat_ws("/", *parts))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
